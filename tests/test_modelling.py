import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql.functions import expr, isnotnull

from feedmill.feeds import FEEDS, TRANSACTIONS
from feedmill.operators.calendar import DateRange
from feedmill.operators.frames import create_literal_df
from feedmill.plans import modelling
from feedmill.plans.modelling.categories import fill_categories
from feedmill.plans.modelling.load_volume import detect_volume_anomalies
from feedmill.plans.modelling.outliers import compute_outlier_bounds
from feedmill.plans.modelling.templates import learn_templates
from feedmill.plans.modelling.traffic import forecast_week
from feedmill.sources.log_lines import read_job_log_entries, read_requests
from feedmill.sources.tables import read_table
from tests import by_hand
from tests.support import assert_rows, read_table_rows

MARCH = date(2025, 3, 1)


def reference_outlier_trimming(payments, max_trims=20):
    amounts_by_type = defaultdict(list)
    for transaction_type, raw_amount in payments:
        if transaction_type and by_hand.amount(raw_amount):
            amounts_by_type[transaction_type].append(abs(by_hand.amount(raw_amount)))
    for transaction_type, amounts in amounts_by_type.items():
        log_amounts = [math.log(amount) for amount in amounts]
        for trims in range(max_trims + 1):
            mean, margin = statistics.mean(log_amounts), 3 * statistics.pstdev(
                log_amounts
            )
            inliers = [x for x in log_amounts if abs(x - mean) <= margin + 1e-12]
            if len(inliers) == len(log_amounts) or trims == max_trims:
                break
            log_amounts = inliers
        bounds = math.exp(mean - margin), math.exp(mean + margin)
        over_million_count = sum(amount > 1_000_000 for amount in amounts)
        yield transaction_type, len(amounts), len(amounts) - len(
            log_amounts
        ), trims, *bounds, over_million_count


def test_amount_outlier_limits(spark, data_dir):
    payments = [
        (r["transaction_type"], r["amount"])
        for r in read_table_rows(data_dir, TRANSACTIONS.table)
    ]
    assert_rows(
        modelling.amount_outlier_limits(spark, data_dir),
        reference_outlier_trimming(payments),
    )


def test_trimming_keeps_equal_and_boundary_amounts_and_stops_at_max_trims(spark):
    payments = (
        [("equal", "0.10")] * 7 + [("borderline", "5")] * 9 + [("borderline", "(70)")]
    )
    payments += [
        ("layered", raw_amount)
        for raw_amount in ["1"] * 60 + ["1.01", "1.10", "3", "900000000"]
    ]
    payments_df = create_literal_df(
        spark, "transaction_type string, amount string", payments
    )
    expected = list(reference_outlier_trimming(payments, max_trims=2))
    assert [row[3] for row in expected] == [0, 0, 2]
    assert_rows(compute_outlier_bounds(payments_df, max_trims=2), expected)


def reference_least_squares_fit(table, counts):
    def build_features(day):
        return [1, (day - MARCH).days, day.weekday() >= 5][:num_features]

    training_days = [day for day in counts if day < MARCH]
    num_features = 1 + len({day.weekday() >= 5 for day in training_days})
    if len(training_days) >= 5:
        weights, *_ = np.linalg.lstsq(
            [build_features(d) for d in training_days],
            [counts[d] for d in training_days],
        )
        for day in DateRange(MARCH, date(2025, 3, 7)):
            expected = max(float(np.dot(build_features(day), weights)), 0.0)
            yield table, day, counts[day], expected, abs(
                counts[day] - expected
            ) > 0.2 * expected


def test_load_volume_model(spark, data_dir):
    expected = []
    for feed in FEEDS:
        counts = Counter(
            row["_load_date"] for row in read_table_rows(data_dir, feed.table)
        )
        expected += reference_least_squares_fit(feed.table, counts)
    assert_rows(modelling.load_volume_model(spark, data_dir), expected)


def test_declining_weekday_only_volume_forecast_is_clamped_at_zero(spark):
    counts = Counter(
        {date(2025, 2, day): 31 * (30 - day) + day % 2 for day in range(24, 29)}
    )
    schema = "table_name string, load_date date, row_count bigint"
    daily_counts_df = create_literal_df(
        spark, schema, [("t", *count) for count in counts.items()]
    )
    assert_rows(
        detect_volume_anomalies(daily_counts_df, MARCH),
        reference_least_squares_fit("t", counts),
    )


def test_traffic_forecast_beats_mean_baseline_without_data_leakage(spark, training_dir):
    forecast_df = modelling.traffic_forecast(spark, training_dir)
    hourly_rows = forecast_df.collect()
    history_df = read_requests(spark, training_dir).filter(
        "requested_at < DATE '2025-03-01'"
    )
    hourly_mean = history_df.filter("requested_at >= DATE '2025-01-22'").count() / (
        38 * 24
    )
    total_abs_error = sum(
        abs(row.forecast_requests - row.actual_requests) for row in hourly_rows
    )
    assert len(hourly_rows) == 168
    assert total_abs_error <= 0.7 * sum(
        abs(hourly_mean - row.actual_requests) for row in hourly_rows
    )

    history_only_forecast_df = forecast_week(history_df, date(2025, 1, 22), MARCH)
    assert_rows(
        history_only_forecast_df,
        [(row.hour_start, 0, row.forecast_requests) for row in hourly_rows],
    )


def test_category_model_matches_or_beats_merchant_lookup_without_label_leakage(
    spark, training_dir
):
    label_counts = defaultdict(Counter)
    for row in read_table_rows(training_dir, TRANSACTIONS.table):
        if by_hand.scrub(row["category"]) and row["_load_date"] < MARCH:
            for merchant in {
                None,
                row["merchant_name"] and row["merchant_name"].lower(),
            }:
                label_counts[merchant][by_hand.scrub(row["category"])] += 1

    def predict_baseline(merchant):
        counts = label_counts.get(merchant and merchant.lower(), label_counts[None])
        return min(counts, key=lambda label: (-counts[label], label))

    rows = modelling.transaction_category_fill(spark, training_dir).collect()
    holdout_rows = [row for row in rows if row.role == "holdout"]
    assert len(holdout_rows) >= 1000
    assert {row.predicted_category for row in rows} <= set(label_counts[None])
    assert sum(row.predicted_category == row.category for row in holdout_rows) >= sum(
        predict_baseline(row.merchant_name) == row.category for row in holdout_rows
    )

    relabelled_df = read_table(spark, training_dir, TRANSACTIONS.table).withColumn(
        "category", expr("if(_load_date < DATE '2025-03-01', category, 'wrong')")
    )
    predictions_df = fill_categories(relabelled_df, MARCH).select(
        "merchant_name", "predicted_category"
    )
    assert_rows(
        predictions_df, [(row.merchant_name, row.predicted_category) for row in rows]
    )


def test_predicts_category_for_every_non_training_row(spark, awkward_dir):
    expected = [
        (
            row["transaction_id"],
            row["merchant_name"],
            row["_load_date"],
            role,
            label,
            True,
        )
        for row in read_table_rows(awkward_dir, TRANSACTIONS.table)
        for label in [by_hand.scrub(row["category"])]
        for role in ["holdout" if label else "fill"]
        if not label or row["_load_date"] >= MARCH
    ]
    result_df = modelling.transaction_category_fill(spark, awkward_dir)
    assert_rows(
        result_df.withColumn("predicted_category", isnotnull("predicted_category")),
        expected,
    )


def test_learn_templates_recovers_templates_from_generated_messages(spark):
    rng = random.Random(4)
    templates = {
        "cannot copy <*> to <*>": [
            ["orders", "stock", "people"],
            ["east", "west", "north"],
        ],
        "feed answered <*> twice": [["401", "503"]],
        "bad cell near <*>": [['"Zoë"', '"two words"']],
        "disk is full": [],
        "disk is slow": [],
        **dict.fromkeys(["timeout", "refused", "killed", ""], []),
    }
    entries = [
        (
            template.replace("<*>", "{}").format(*map(rng.choice, values)),
            "ERROR" if n % 4 else "WARN",
            datetime(2025, 2, 3) + timedelta(hours=n),
        )
        for template, values in templates.items()
        for n in range(100)
    ]
    entries_df = create_literal_df(
        spark, "message string, level string, logged_at timestamp", entries
    )
    learned_df = learn_templates(entries_df).select(
        "template", "entry_count", "error_count"
    )
    assert_rows(learned_df, [(template, 100, 75) for template in templates])


def test_every_warning_and_error_matches_one_template(spark, data_dir):
    templates = modelling.log_message_templates(spark, data_dir).collect()
    entries_df = read_job_log_entries(spark, data_dir).filter(
        "level IN ('WARN', 'ERROR')"
    )
    assert sum(template.entry_count for template in templates) == entries_df.count()
    assert len(templates) < entries_df.select("message").distinct().count()
