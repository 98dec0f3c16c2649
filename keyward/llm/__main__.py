"""Command-line entry point for the corpus jobs: `python -m keyward.llm --help`."""

from keyward.cli import main
from keyward.llm import jobs
from keyward.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
