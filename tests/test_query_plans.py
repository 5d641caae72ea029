"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from contextlib import ExitStack
from datetime import date

import pytest
from feedmill.operators.calendar import DateRange
from feedmill.operators.frames import skew_safe_join
from feedmill.plans import cleansing, housekeeping, operations, quality, traffic
from feedmill.plans.quality.checks import STANDARD_SUITE, count_date_range
from feedmill.session import configure_session, setting
from feedmill.sinks.parquet import unhandled_files
from feedmill.sources.feed_files import (
    filter_feed_files,
    parse_csv_files,
    parse_files,
    explode_records,
)
from feedmill.sources.log_lines import extract_requests
from feedmill.sources.tables import read_feed_tables, read_table
from tests.support import make_landed_file, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_skew_safe_join_lets_aqe_split_skewed_partition(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.shuffle.partitions": "32",
    }
    configure_session(spark)
    with ExitStack() as stack:
        for name, value in skew_join_conf.items():
            stack.enter_context(setting(spark, name, value))
        skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id"
        )
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        totals_df = (
            joined_df.groupBy("key").sum("id", "count").filter("`sum(count)` > 1")
        )
        assert len(totals_df.collect()) == 1
        assert "skew=true" in plan_of(totals_df)


def test_csv_files_are_parsed_once_without_shuffle_or_python_udf(
    spark, awkward_dir, plan_of
):
    files_df = filter_feed_files(
        read_table(spark, awkward_dir, "landed_files"), ["csv"]
    )
    plan = plan_of(
        explode_records(parse_csv_files(files_df).filter("verdict = 'valid'"))
    )
    assert plan.count("regexp_extract_all(") == 1
    assert "StringEndsWith(file_name,.csv)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_single_day_check_pushes_down_filters_for_day_and_prior_week(
    spark, awkward_dir, plan_of
):
    date_range = DateRange(date(2025, 3, 7), date(2025, 3, 7))
    counts_df = count_date_range(
        read_feed_tables(spark, awkward_dir), STANDARD_SUITE, date_range
    )
    pushed_filters = [
        line
        for line in plan_of(counts_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    lower_bounds = {
        re.search(r"GreaterThanOrEqual\(_load_date,(.*?)\)", line)[1]
        for line in pushed_filters
    }
    assert lower_bounds == {"2025-02-28", "2025-03-07"}


def test_rerun_skips_older_files_via_predicate_pushdown(
    spark, tmp_path, workspace, plan_of
):
    for day in (3, 4):
        files = [make_landed_file(day, "a.csv", "", f"2025-02-0{day}")]
        data_dir = write_tables(tmp_path, landed_files=files)
        with unhandled_files(
            workspace, "test", read_table(spark, data_dir, "landed_files")
        ) as new_files_df:
            assert [file.file_id for file in new_files_df.collect()] == [day]
    assert "GreaterThanOrEqual(modified_at,2025-02-04" in plan_of(new_files_df)


def test_json_is_decoded_once(spark, awkward_dir, plan_of):
    files_df = filter_feed_files(read_table(spark, awkward_dir, "landed_files"))
    plan = plan_of(explode_records(parse_files(files_df).filter("verdict = 'valid'")))
    assert plan.count("decode_json(") == 1


def test_request_regex_is_evaluated_once_when_filtered(spark, awkward_dir, plan_of):
    requests_df = extract_requests(read_table(spark, awkward_dir, "access_log"))
    plan = plan_of(
        requests_df.filter("status >= 400 AND bytes > 0").select("client_ip", "url")
    )
    assert plan.count("HTTP/") == 1
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        cleansing.normalize_amounts,
        cleansing.normalize_dates,
        cleansing.normalize_phones,
    ],
)
def test_values_are_normalized_without_shuffle(spark, awkward_dir, plan_of, job):
    plan = plan_of(job(spark, awkward_dir))
    assert "Exchange" not in plan and "notes" not in plan


@pytest.mark.parametrize(
    "job", [operations.error_pattern_samples, housekeeping.backup_listing]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, awkward_dir, plan_of, job
):
    limits = plan_of(job(spark, awkward_dir), "simple").split("WindowGroupLimit")[1:]
    assert any(limit.partition("\n")[0].endswith("Partial") for limit in limits)


@pytest.mark.parametrize(
    "job",
    [
        operations.etl_run_sla,
        operations.health_outages,
        quality.order_price_check,
        traffic.client_monthly_usage,
        traffic.peak_traffic,
    ],
)
def test_order_dependent_jobs_avoid_single_partition_and_quadratic_joins(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert not any(
        node in plan for node in ("SinglePartition", "Cartesian", "NestedLoop")
    )
