"""CLI entry point for `python -m keyward` and `spark-submit`."""

from keyward.cli import main

if __name__ == "__main__":
    main()
