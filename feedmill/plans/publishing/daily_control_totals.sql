-- Daily control totals of the transactions, for reconciling with the vendor's own figures.
-- Amounts may carry currency signs, thousands separators and accounting brackets.
WITH bare AS (
    SELECT
        _load_date AS load_date,
        transaction_type,
        currency,
        translate(btrim(amount, ' \t\r\n'), '$€£¥,', '') AS digits
    FROM vendor_b_transactions
),

typed AS (
    SELECT
        load_date,
        transaction_type,
        currency,
        CASE
            WHEN digits RLIKE r'\A(?:-?\d+(?:\.\d+)?|\(\d+(?:\.\d+)?\))\z'
                THEN try_cast(translate(digits, '()', '-') AS DECIMAL(18, 2))
        END AS amount
    FROM bare
)

SELECT
    load_date,
    transaction_type,
    currency,
    count(*) AS row_count,
    count(amount) AS amount_count,
    sum(cast(amount AS DECIMAL(38, 2))) AS total_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount
FROM typed
GROUP BY load_date, transaction_type, currency
