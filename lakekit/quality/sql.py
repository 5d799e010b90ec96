"""What the quality queries return, stated in DuckDB's SQL. The tests compare the two."""

from collections.abc import Iterable

from lakekit.functions.sql import money_of_text, time_of

_EMAIL_PATTERN = r"[[:alnum:]._%+-]+@[[:alnum:].-]+\.[[:alpha:]]{2,}"


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


EVENT_CHECKS = """
WITH figures AS (
    SELECT count(*) AS row_count, count(*) - count(id) AS null_ids,
           count(*) - count(event_time) AS null_times,
           count(id) FILTER (copies > 1) AS repeated,
           count(*) FILTER (amount NOT BETWEEN 0 AND 1000000) AS outside,
           count(DISTINCT id) / nullif(count(id), 0) AS share,
           (epoch_us(TIMESTAMP '2025-06-01 00:15:00') - epoch_us(max(event_time))) / 6e7 AS lag
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM events_silver)
), checks AS (
    SELECT unnest(range(1, 10))::INT AS check_no,
           unnest([1, null_ids, repeated, 1, null_times, outside, row_count, share, lag])
               AS observed,
           unnest([true, null_ids = 0, repeated = 0, true, null_times = 0, outside = 0,
                   row_count BETWEEN 1 AND 100000000, share >= 0.99, lag <= 30]) IS TRUE AS success
    FROM figures
)
SELECT *, bool_and(success OR check_no = 9) OVER () AS gate_passed FROM checks
"""

# The standard suite's checks of single rows: which rows each looks at, and which of them fail.
_ROW_CHECKS = {
    2: ("true", "id IS NULL"),
    3: ("id IS NOT NULL", "count(*) OVER (PARTITION BY id) > 1"),
    5: ("true", "event_time IS NULL"),
    6: ("amount IS NOT NULL", "amount NOT BETWEEN 0 AND 1000000"),
}

FAILING_EVENTS = _union_all(
    f"""
    SELECT '{table}' AS table_name, {number} AS check_no, id, event_time, amount::DOUBLE AS amount,
           _source_file, _record_hash, count(*) OVER () AS failing_rows,
           count(*) OVER () / checked AS failing_share
    FROM (SELECT *, {fails} AS fails, count(*) OVER () AS checked FROM {table} WHERE {looked_at})
    WHERE fails"""
    for table in ("events_bronze", "events_silver")
    for number, (looked_at, fails) in _ROW_CHECKS.items()
)

GATED_DAILY_LOADS = """
WITH RECURSIVE loads AS (
    SELECT row_number() OVER (ORDER BY _ingestion_date) AS turn, _ingestion_date AS load_date,
           count(*) AS load_rows,
           100 * count(id) - 99 * count(*) AS id_margin,
           100 * count(event_time) - 99 * count(*) AS time_margin,
           100 * count(*) FILTER (amount BETWEEN 0 AND 1000000) - 99 * count(amount)
               AS amount_margin
    FROM events_bronze GROUP BY _ingestion_date
), kept(turn, checks_failed, table_rows, ids, times, amounts) AS (
    SELECT 0::BIGINT, 0, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT loads.turn,
           (ids + id_margin < 0)::INT + (times + time_margin < 0)::INT
               + (amounts + amount_margin < 0)::INT AS failed,
           table_rows + if(failed = 0, load_rows, 0), ids + if(failed = 0, id_margin, 0),
           times + if(failed = 0, time_margin, 0), amounts + if(failed = 0, amount_margin, 0)
    FROM kept JOIN loads ON loads.turn = kept.turn + 1
)
SELECT load_date, load_rows, checks_failed, checks_failed > 0 AS rolled_back, table_rows
FROM loads JOIN kept USING (turn)
"""

TRANSACTION_CHECKS = """
WITH sales AS (
    SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS same_id,
           count(transaction_id) OVER (PARTITION BY transaction_id, _valid_from) AS same_version
    FROM transactions_silver WHERE _is_current
), checks(check_no, name, bad, allowed) AS (
    SELECT 1, 'column_values_to_not_be_null', count(*) - count(transaction_id), count(*) // 100
    FROM sales
    UNION ALL SELECT 2, 'column_values_to_be_unique', count(*) FILTER (same_id > 1), 0 FROM sales
    UNION ALL SELECT 3, 'compound_columns_to_be_unique', count(*) FILTER (same_version > 1), 0
    FROM sales
    UNION ALL SELECT 4, 'column_values_to_be_in_set',
        count(*) FILTER (status NOT IN ('pending', 'completed', 'failed', 'cancelled', 'refunded')),
        count(status) // 100 FROM sales
    UNION ALL SELECT 5, 'column_values_to_match_regex',
        count(*) FILTER (NOT regexp_full_match(channel, '[a-z_]+')), 0 FROM sales
    UNION ALL SELECT 6, 'column_values_to_be_between',
        count(*) FILTER (amount NOT BETWEEN 0 AND 1000000), 0 FROM sales
    UNION ALL SELECT 7, 'column_values_to_be_between',
        count(*) FILTER (transaction_date > DATE '2025-06-30'), 0 FROM sales
)
SELECT check_no, 'expect_' || name AS expectation, bad::DOUBLE AS observed,
       bad <= allowed AS success
FROM checks
"""

LAYER_FRESHNESS = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS limit_minutes,
           max({column}) AS newest,
           (epoch_us(TIMESTAMP '2025-07-01 00:45:00') - epoch_us(newest)) / 6e7 AS lag_minutes,
           (lag_minutes <= {limit}) IS TRUE AS is_fresh
    FROM {table}"""
    for table, column, limit in (
        ("events_bronze", "_ingestion_timestamp", 60),
        ("transactions_bronze", "_ingestion_timestamp", 60),
        ("events_silver", "event_time", 30),
        ("transactions_silver", "_valid_from", 60),
        ("transactions_features", "_valid_from", 360),
    )
)

KEY_COMPLETENESS = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count({column}) / nullif(count(*), 0) AS filled_share,
           100 * null_count <= row_count AS success
    FROM {table} WHERE _is_current"""
    for table, columns in (
        ("events_silver", "id event_time customer_id"),
        (
            "transactions_silver",
            "transaction_id transaction_date product_id customer_id",
        ),
        ("customers_silver", "customer_id email"),
    )
    for column in columns.split()
)

DUPLICATE_BUSINESS_KEYS = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{scope}' AS scope,
           (SELECT count(*) FROM {table} WHERE {rows} AND {key} IS NULL) AS null_key_rows,
           count(*) AS key_count, count(*) FILTER (copies > 1) AS duplicate_keys,
           coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS duplicate_rows,
           coalesce(max(copies), 0) AS max_copies, duplicate_keys = 0 AS success
    FROM (SELECT count(*) AS copies FROM {table}
          WHERE {rows} AND {key} NOTNULL GROUP BY {key}{start})"""
    for table, key in (
        ("events_silver", "id"),
        ("transactions_silver", "transaction_id"),
        ("customers_silver", "customer_id"),
    )
    for scope, rows, start in (
        ("current", "_is_current", ""),
        ("versions", "true", ", _valid_from"),
    )
)

# The true numbers that `estimated_unique_ids` comes close to.
EXACT_UNIQUE_IDS = """
SELECT 'events_bronze' AS table_name, count(id) AS value_count, count(DISTINCT id) AS distinct_count
FROM events_bronze
UNION ALL SELECT 'events_silver', count(id), count(DISTINCT id) FROM events_silver WHERE _is_current
UNION ALL SELECT 'transactions_silver', count(transaction_id), count(DISTINCT transaction_id)
FROM transactions_silver WHERE _is_current
"""

UNCONVERTIBLE_TEXT = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS value_count,
           count({column}) - count({conversion(column)}) AS bad_count,
           bad_count / nullif(value_count, 0) AS bad_share, bad_count = 0 AS success
    FROM {table}"""
    for table, column, conversion in (
        ("events_bronze", "transaction_date", time_of),
        ("events_bronze", "discount_value", money_of_text),
        ("customers_bronze", "signup_date", time_of),
        ("customers_bronze", "credit_amount", money_of_text),
    )
)

MALFORMED_EMAILS_AND_IDS = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value,
           count(*) AS row_count
    FROM {table} WHERE _is_current AND NOT regexp_full_match({column}, '{pattern}') GROUP BY ALL"""
    for table, column, pattern in (
        ("customers_silver", "email", _EMAIL_PATTERN),
        ("events_silver", "customer_email", _EMAIL_PATTERN),
        ("events_silver", "id", r"EV-\d{13}"),
    )
)

SCHEMA_DIFFERENCES = """
WITH expected(layer, column_name, expected_type) AS (VALUES
    ('bronze_raw', 'ingestion_date', 'timestamp'), ('bronze_raw', 'source_system', 'string'),
    ('bronze_raw', 'raw_payload', 'string'), ('bronze_raw', 'checksum', 'string'),
    ('silver_cleansed', 'id', 'string'), ('silver_cleansed', 'created_at', 'timestamp'),
    ('silver_cleansed', 'updated_at', 'timestamp'), ('silver_cleansed', 'is_valid', 'boolean'),
    ('gold_aggregated', 'date', 'date'), ('gold_aggregated', 'metric_name', 'string'),
    ('gold_aggregated', 'metric_value', 'double'),
    ('gold_aggregated', 'dimensions', 'map<string,string>')
), actual AS (
    SELECT layer, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS actual_type
    FROM (SELECT 'bronze_raw' AS layer, * FROM (DESCRIBE landing_events)
          UNION ALL SELECT 'silver_cleansed', * FROM (DESCRIBE events_silver)
          UNION ALL SELECT 'gold_aggregated', * FROM (DESCRIBE transactions_features))
)
SELECT layer, column_name, expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN expected_type = actual_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM expected FULL JOIN actual USING (layer, column_name)
"""
