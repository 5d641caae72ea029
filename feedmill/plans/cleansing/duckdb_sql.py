"""DuckDB reference queries that give the expected results of the cleansing jobs in tests."""

from feedmill.feeds import CUSTOMERS, ORDERS, SHIPMENTS, TRANSACTIONS
from feedmill.functions.duckdb_sql import (
    ALL_CELLS,
    DATE_FORMATS,
    amount,
    cells,
    day,
    parse_date_with_format,
    union_all_feeds,
    select_latest_records,
    normalize_phone,
    normalize_nulls,
    trim_whitespace,
)

NORMALIZE_PHONES = rf"""
    SELECT table_name, record_key, raw_value AS raw_phone, {normalize_phone(normalize_nulls("raw_value"))} AS phone,
           CASE WHEN phone IS NULL THEN 'missing' WHEN phone = '+10000000000' THEN 'placeholder'
                WHEN regexp_full_match(phone, '\+1\d{{10}}') THEN 'standard'
                WHEN phone LIKE '+%' THEN 'international' ELSE 'unrecognised' END AS kind
    FROM ({cells({ORDERS: ["phone"], CUSTOMERS: ["phone"]})})"""

_AMOUNTS = cells(
    {ORDERS: ["total_amount"], TRANSACTIONS: ["amount"], CUSTOMERS: ["lifetime_value"]}
)

NORMALIZE_AMOUNTS = f"""
    SELECT table_name, record_key, raw_value, {amount("raw_value")} AS amount,
           CASE WHEN {normalize_nulls("raw_value")} IS NULL THEN 'missing'
                WHEN amount IS NULL THEN 'unreadable' ELSE 'ok' END AS state
    FROM ({_AMOUNTS})"""

_DATES = cells(
    {
        ORDERS: ["order_date", "ship_date"],
        SHIPMENTS: ["ship_date", "delivery_date"],
        CUSTOMERS: ["created_date", "last_order_date"],
    }
)
_DATE_FORMAT_CASES = " ".join(
    f"WHEN {parse_date_with_format('t', name)} IS NOT NULL THEN '{name}'"
    for name in DATE_FORMATS
)

NORMALIZE_DATES = f"""
    SELECT table_name, column_name, record_key, raw_value, {day("raw_value")} AS parsed_date,
           CASE WHEN t IS NULL THEN 'missing' {_DATE_FORMAT_CASES} ELSE 'unreadable' END AS layout,
           coalesce({parse_date_with_format("t", "M/d/yyyy")} <> {parse_date_with_format("t", "d/M/yyyy")}, false) AS ambiguous
    FROM (SELECT *, {normalize_nulls("raw_value")} AS t FROM ({_DATES}))"""

NULL_WORD_SCRUB = f"""
    SELECT table_name, column_name, count(*) FILTER (raw_value IS NULL) AS already_null,
           count(*) FILTER (bare = '') AS blank_cells,
           count(*) FILTER (bare <> '' AND clean IS NULL) AS null_word_cells,
           count(*) FILTER (clean <> raw_value) AS trimmed_cells,
           count(*) FILTER (clean = raw_value) AS unchanged_cells
    FROM (SELECT *, {trim_whitespace("raw_value")} AS bare, {normalize_nulls("raw_value")} AS clean
          FROM ({ALL_CELLS}))
    GROUP BY ALL"""

DEDUPE_WAREHOUSE = union_all_feeds(lambda feed: f"""
    SELECT '{feed.table}' AS table_name, _load_date AS load_date, count(*) AS rows_before,
           count(*) FILTER (copy_no > 1) AS rows_removed,
           count(*) FILTER (copy_no = 1) AS rows_after
    FROM (SELECT _load_date, row_number() OVER (PARTITION BY {", ".join(feed.columns)}
                   ORDER BY _load_date, _source_file NULLS FIRST) AS copy_no FROM {feed.table})
    GROUP BY _load_date""")

CUSTOMER_CHANGE_HISTORY = f"""
    WITH days AS (
        SELECT customer_id, _load_date, lower({normalize_nulls("email")}) AS email,
               {normalize_phone(normalize_nulls("phone"))} AS phone, {normalize_nulls("address")} AS address,
               {normalize_nulls("segment")} AS segment
        FROM ({select_latest_records(CUSTOMERS, "_load_date")})),
    changes AS (
        SELECT * FROM days
        QUALIFY [email, phone, address, segment] IS DISTINCT FROM
          lag([email, phone, address, segment]) OVER (PARTITION BY customer_id ORDER BY _load_date))
    SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, email, phone, address,
           segment, _load_date AS valid_from, lead(_load_date) OVER w AS valid_to,
           valid_to IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY _load_date)"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE people AS (
        SELECT DISTINCT customer_id AS id, lower({normalize_nulls("email")}) AS email,
               {normalize_phone(normalize_nulls("phone"))} AS phone
        FROM customer_data WHERE customer_id <> ''),
    links AS (
        SELECT a.id AS one, b.id AS other FROM people a JOIN people b USING (email)
        WHERE contains(email, '@')
        UNION
        SELECT a.id, b.id FROM people a JOIN people b USING (phone)
        WHERE phone LIKE '+%' AND phone <> '+10000000000'),
    reached AS (
        SELECT id, id AS other FROM people
        UNION
        SELECT id, links.other FROM reached JOIN links ON links.one = reached.other)
    SELECT id AS customer_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY id"""
