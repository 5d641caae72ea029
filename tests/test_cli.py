from datetime import date, datetime, timezone

import pytest

from feedmill.cli import JOBS, build_parser, main
from tests.support import make_landed_file, write_tables


@pytest.mark.parametrize("job", JOBS)
def test_help_shows_job_description(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_run_date_defaults_to_today_and_filters_default_to_none():
    nightly_args = build_parser().parse_args(["nightly_etl", "--data-dir", "x"])
    assert (nightly_args.run_date, nightly_args.since) == (
        datetime.now(timezone.utc).date(),
        None,
    )
    date_args = ["--start", "2025-02-03", "--end", "2025-02-04"]
    backfill_args = build_parser().parse_args(
        ["reprocess_date_range", "--data-dir", "x", *date_args]
    )
    assert (backfill_args.start, backfill_args.tables) == (date(2025, 2, 3), None)


@pytest.mark.parametrize("days", [[], ["--start", "2025-02-30", "--end", "2025-03-01"]])
def test_backfill_requires_valid_start_and_end_dates(days):
    with pytest.raises(SystemExit, match="2"):
        main(["reprocess_date_range", "--data-dir", "x", *days])


@pytest.mark.usefixtures("spark")
def test_exit_code_reflects_job_outcome(awkward_dir, tmp_path):
    assert main(["storage_usage", "--data-dir", awkward_dir]) == 0
    assert (
        main(
            ["data_quality_run", "--data-dir", awkward_dir, "--run-date", "2025-03-07"]
        )
        == 1
    )
    malformed_dir = write_tables(
        tmp_path, landed_files=[make_landed_file(1, "customer_1.json", "[")]
    )
    date_args = ["--start", "2025-02-03", "--end", "2025-02-03"]
    assert main(["reprocess_date_range", "--data-dir", malformed_dir, *date_args]) == 1
