"""DuckDB reference queries that compute the quality jobs' expected results for tests."""

from feedmill.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, SHIPMENTS, TRANSACTIONS
from feedmill.functions.duckdb_sql import (
    ALL_CELLS,
    ALL_KEYS,
    amount,
    day,
    union_all_feeds,
    parse_utc_timestamp,
    select_latest_records,
    percentage,
    normalize_nulls,
    parse_integer,
)

_VENDOR_FEEDS = (ORDERS, TRANSACTIONS, SHIPMENTS)


def _date_spine_sql(feeds) -> str:
    load_dates_sql = union_all_feeds(
        lambda feed: f"SELECT _load_date AS d FROM {feed.table}", feeds
    )
    return f"""(SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS check_date
                FROM ({load_dates_sql}))"""


def _row_counts_sql(date_spine: str) -> str:
    counts_sql = union_all_feeds(lambda feed: f"""
        SELECT '{feed.table}' AS table_name, check_date,
               (SELECT count(*) FROM {feed.table} WHERE _load_date = check_date) AS row_count,
               (SELECT coalesce(round(count(*) / nullif(count(DISTINCT _load_date), 0)), 0)
                FROM {feed.table}
                WHERE _load_date BETWEEN check_date - 7 AND check_date - 1)::BIGINT AS baseline
        FROM {date_spine}""")
    return f"""
        SELECT *, abs(row_count - baseline) * 100 // nullif(baseline, 0) AS deviation_pct,
               CASE WHEN baseline = 0 AND row_count = 0 THEN 'WARN'
                    WHEN deviation_pct > 20 THEN if(row_count = 0, 'FAIL', 'WARN')
                    ELSE 'PASS' END AS status
        FROM ({counts_sql})"""


def _null_rates_sql(date_spine: str) -> str:
    thresholds = {
        ORDERS: {"order_id": 0, "customer_id": 0, "order_date": 0, "total_amount": 5},
        TRANSACTIONS: {"transaction_id": 0, "amount": 0},
        SHIPMENTS: {"shipment_id": 0, "tracking_number": 10},
        CUSTOMERS: {"email": 5},
    }
    return " UNION ALL ".join(
        f"""SELECT '{feed.table}' AS table_name, '{column}' AS column_name, check_date,
                   count(_load_date) AS row_count,
                   count(_load_date) FILTER (coalesce({column}, '') = '') AS missing_count,
                   {percentage("missing_count", "row_count")} AS null_pct, {max_pct} AS max_pct,
                   if(floor(null_pct) > {max_pct}, 'FAIL', 'PASS') AS status
            FROM {date_spine} LEFT JOIN {feed.table} ON _load_date = check_date GROUP BY check_date"""
        for feed, column_thresholds in thresholds.items()
        for column, max_pct in column_thresholds.items()
    )


def _duplicate_keys_sql(date_spine: str) -> str:
    return union_all_feeds(
        lambda feed: f"""
        SELECT '{feed.table}' AS table_name, check_date, count(n) AS duplicate_keys,
               coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
               if(count(n) > 0, 'WARN', 'PASS') AS status
        FROM {date_spine} LEFT JOIN (
            SELECT _load_date, count(*) AS n FROM {feed.table}
            GROUP BY _load_date, {feed.key} HAVING n > 1) ON _load_date = check_date
        GROUP BY check_date""",
        _VENDOR_FEEDS,
    )


def _freshness_sql(date_spine: str) -> str:
    return union_all_feeds(
        lambda feed: f"""
        SELECT '{feed.table}' AS table_name, check_date, max(_load_date) AS last_load_date,
               (check_date - last_load_date)::INTEGER AS days_stale,
               if(days_stale = 0, 'PASS', 'WARN') AS status
        FROM {date_spine} LEFT JOIN {feed.table} ON _load_date <= check_date GROUP BY check_date""",
        _VENDOR_FEEDS,
    )


def _business_rules_sql(date_spine: str) -> str:
    rules = [
        ("negative_amounts", ORDERS, "total_amount", amount, "v < 0"),
        ("future_ship_dates", SHIPMENTS, "ship_date", day, "v > check_date"),
        ("amount_outliers", TRANSACTIONS, "amount", amount, "abs(v) > 1000000"),
    ]
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS rule_name, check_date, count(_load_date) AS row_count,
                   count(*) FILTER ({violation_condition}) AS violations,
                   count(filled) FILTER (v IS NULL) AS unreadable,
                   if(violations > 0, 'WARN', 'PASS') AS status
            FROM {date_spine} LEFT JOIN (
                SELECT _load_date, {parse(column)} AS v, {normalize_nulls(column)} AS filled
                FROM {feed.table}) ON _load_date = check_date
            GROUP BY check_date"""
        for name, feed, column, parse, violation_condition in rules
    )


def _all_checks_sql(date_spine: str) -> str:
    key_cases = " ".join(
        f"WHEN '{feed.table}' THEN '.{feed.key}'" for feed in _VENDOR_FEEDS
    )
    return f"""
        SELECT check_date, 'row_count' AS check_type, table_name AS target,
               row_count::DECIMAL(18, 2) AS metric, status FROM ({_row_counts_sql(date_spine)})
        UNION ALL SELECT check_date, 'null_rate', table_name || '.' || column_name, null_pct, status
        FROM ({_null_rates_sql(date_spine)})
        UNION ALL SELECT check_date, 'duplicates', table_name || CASE table_name {key_cases} END,
               duplicate_keys, status FROM ({_duplicate_keys_sql(date_spine)})
        UNION ALL SELECT check_date, 'freshness', table_name, days_stale, status
        FROM ({_freshness_sql(date_spine)})
        UNION ALL SELECT check_date, 'biz_rule', rule_name, violations, status
        FROM ({_business_rules_sql(date_spine)})"""


DQ_ROW_COUNTS = _row_counts_sql(_date_spine_sql(FEEDS))
DQ_NULL_RATES = _null_rates_sql(_date_spine_sql((*_VENDOR_FEEDS, CUSTOMERS)))
DQ_DUPLICATE_KEYS = _duplicate_keys_sql(_date_spine_sql(_VENDOR_FEEDS))
DQ_FRESHNESS = _freshness_sql(_date_spine_sql(_VENDOR_FEEDS))
DQ_BUSINESS_RULES = _business_rules_sql(_date_spine_sql(_VENDOR_FEEDS))

# Excludes `details`, which is free-form text.
QUALITY_RUN_VERDICTS = f"""
    SELECT check_type, target, metric::DECIMAL(18, 2) AS metric, status,
           CASE WHEN bool_or(status = 'FAIL') OVER () THEN 1
                WHEN bool_or(status = 'WARN') OVER () THEN 2 ELSE 0 END AS exit_code
    FROM ({_all_checks_sql("(SELECT DATE '2025-03-07' AS check_date)")})"""

DQ_DAILY_SCORECARD = f"""
    SELECT check_date, count(*) AS checks, count(*) FILTER (status = 'PASS') AS passed,
           count(*) FILTER (status = 'WARN') AS warned, count(*) FILTER (status = 'FAIL') AS failed,
           CASE WHEN failed > 0 THEN 1 WHEN warned > 0 THEN 2 ELSE 0 END AS exit_code,
           coalesce(string_agg(name, ',' ORDER BY name) FILTER (status = 'FAIL'), '')
             AS failed_checks
    FROM (SELECT *, check_type || ':' || target AS name FROM ({_all_checks_sql(_date_spine_sql(FEEDS))}))
    GROUP BY check_date"""

COLUMN_PROFILE = f"""
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(v) AS missing_count,
           count(DISTINCT v) AS distinct_count, min(length(v))::INTEGER AS min_length,
           max(length(v))::INTEGER AS max_length, count({amount("v")}) AS amount_count,
           count({day("v")}) AS date_count,
           first(v ORDER BY times DESC, v) AS top_value, max(times) AS top_count
    FROM (SELECT *, count(v) OVER (PARTITION BY table_name, column_name, v) AS times
          FROM (SELECT *, nullif(raw_value, '') AS v FROM ({ALL_CELLS})))
    GROUP BY table_name, column_name"""

EXACT_KEY_GROWTH = f"""
    WITH keyed AS (SELECT * FROM ({ALL_KEYS}) WHERE business_key <> '')
    SELECT d.table_name, d.load_date,
           count(*) FILTER (k.load_date = d.load_date) AS rows_day, count(*) AS rows_to_date,
           count(DISTINCT business_key) FILTER (k.load_date = d.load_date) AS keys_day,
           count(DISTINCT business_key) AS keys_to_date
    FROM (SELECT DISTINCT table_name, load_date FROM keyed) d
    JOIN keyed k ON k.table_name = d.table_name AND k.load_date <= d.load_date
    GROUP BY ALL"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation, _load_date AS load_date,
               count(*) FILTER (v IS NULL) AS missing_count,
               count(v) FILTER (since <= _load_date) AS matched_count,
               count(v) FILTER (since > _load_date) AS early_count,
               count(v) FILTER (since IS NULL) AS orphan_count
        FROM (SELECT _load_date, nullif({column}, '') AS v,
                     (SELECT min(p._load_date) FROM {parent} p WHERE p.{key} = c.{column}) AS since
              FROM {child} c)
        GROUP BY _load_date"""
    for name, child, column, parent, key in map(
        str.split,
        [
            "order_customer vendor_a_orders customer_id customer_data customer_id",
            "order_product vendor_a_orders product_code product_catalog product_code",
            "inventory_product vendor_a_inventory product_code product_catalog product_code",
            "shipment_order vendor_c_shipments order_reference vendor_a_orders order_id",
        ],
    )
)

LATE_ARRIVALS = " UNION ALL ".join(
    f"""SELECT '{feed.table}' AS table_name, event_date, count(*) AS key_count,
               count(*) FILTER (_load_date < event_date) AS ahead_count,
               count(*) FILTER (_load_date - event_date BETWEEN 0 AND 1) AS on_time_count,
               count(*) FILTER (_load_date - event_date > 1) AS late_count,
               max(_load_date) AS complete_on
        FROM (SELECT _load_date, {event_date_sql} AS event_date FROM {feed.table}
              WHERE {feed.key} <> '' AND event_date IS NOT NULL
              QUALIFY row_number() OVER (
                PARTITION BY {feed.key} ORDER BY _load_date, event_date) = 1)
        GROUP BY event_date"""
    for feed, event_date_sql in {
        ORDERS: day("order_date"),
        TRANSACTIONS: parse_utc_timestamp('"timestamp"') + "::DATE",
        SHIPMENTS: day("ship_date"),
    }.items()
)

ORDER_SHIPMENT_RECONCILIATION = f"""
    SELECT coalesce(o.order_id, s.order_reference) AS order_id,
           lower({normalize_nulls("o.status")}) AS order_status, o.ordered AS order_date,
           coalesce(n, 0) AS shipment_count, first_ship_date,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN order_status = 'cancelled' AND first_ship_date IS NOT NULL
                  THEN 'cancelled_but_shipped'
                WHEN order_status IN ('shipped', 'delivered') AND shipment_count = 0
                  THEN 'shipment_absent'
                WHEN first_ship_date < o.ordered THEN 'shipped_before_order'
                ELSE 'ok' END AS finding
    FROM (SELECT *, {day("order_date")} AS ordered FROM ({select_latest_records(ORDERS)})) o
    FULL JOIN (SELECT order_reference, count(*) AS n, min({day("ship_date")}) AS first_ship_date
               FROM ({select_latest_records(SHIPMENTS)}) WHERE order_reference <> '' GROUP BY ALL) s
      ON s.order_reference = o.order_id"""

ORDER_PRICE_CHECK = f"""
    SELECT o.*, catalog_price, o.unit_price = catalog_price AS price_matches,
           quantity * o.unit_price::DECIMAL(28, 2) = total_amount AS total_matches
    FROM (SELECT order_id, product_code, {day("order_date")} AS order_date,
                 {parse_integer("quantity")} AS quantity, {amount("unit_price")} AS unit_price,
                 {amount("total_amount")} AS total_amount FROM ({select_latest_records(ORDERS)})) o
    ASOF LEFT JOIN (SELECT product_code, _load_date, {amount("unit_price")} AS catalog_price
                    FROM ({select_latest_records(PRODUCTS, "_load_date")})) c
      ON c.product_code = o.product_code AND o.order_date >= c._load_date"""
