"""Test the command-line interface."""

import pytest

from keyward.cli import main
from keyward.plans import usage
from keyward.plans.catalog import JOBS
from tests.helpers import to_multiset, read_output


def test_job_writes_output_tables_and_result(spark, awkward_dir, output_dir, capsys):
    main(["access_audit", "--data-dir", awkward_dir, "--output-dir", output_dir])
    assert to_multiset(read_output(spark, output_dir, "result")) == to_multiset(
        read_output(spark, output_dir, "summary")
    )
    assert "n_requests" in capsys.readouterr().out


def test_options_are_passed_to_job_with_correct_types(spark, awkward_dir, output_dir):
    main(
        [
            "approx_size_percentiles",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            output_dir,
            "--percents",
            "10",
            "75",
        ]
    )
    expected_df = usage.approx_size_percentiles(spark, awkward_dir, [10, 75])
    assert to_multiset(read_output(spark, output_dir, "result")) == to_multiset(
        expected_df
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in JOBS)
