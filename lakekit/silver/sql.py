"""What the silver queries return, stated in DuckDB's SQL. The tests compare the two."""

from lakekit.functions.sql import fingerprint_sql, to_money_sql, money_of_text, time_of

NEWEST_FIRST = "_ingestion_timestamp DESC, _record_hash DESC, _source_file DESC"
TRANSACTION_VALUE_COLUMNS = (
    "transaction_date, product_id, category, merchant_id, region, channel, amount, customer_id, "
    "status"
)

_RUN_TIME = "TIMESTAMP '2025-07-01 02:00:00'"
_VALIDITY_COLUMNS = "_valid_from, _valid_to, _is_current"
_EVENT_COLUMNS = "id, event_time, updated_at, status, amount, customer_id"
_EVENT_TRACKED_COLUMNS = "status, amount, customer_id, updated_at"
_TRANSACTION_COLUMNS = f"transaction_id, {TRANSACTION_VALUE_COLUMNS}"


def latest(
    source: str, key: str, condition: str = "true", order: str = NEWEST_FIRST
) -> str:
    """The first row in `order` of each complete key, among the rows that meet the condition."""
    complete = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""(
    SELECT * FROM {source} WHERE {complete} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


def build_initial_load_sql(kept: str, columns: str, run_time: str = _RUN_TIME) -> str:
    """The rows as open versions."""
    return f"""(
    SELECT {columns}, {run_time} AS _valid_from, NULL::TIMESTAMP AS _valid_to, true AS _is_current
    FROM {kept})"""


def build_merge_sql(
    target: str,
    kept: str,
    key: str,
    tracked: str,
    columns: str,
    run_time: str = _RUN_TIME,
) -> str:
    """The versions of `target` after merging the rows `kept`, of which each key has one."""
    same_key = " AND ".join(f"t.{column} = k.{column}" for column in key.split(", "))
    equal = " AND ".join(
        f"t.{c} IS NOT DISTINCT FROM k.{c}" for c in tracked.split(", ")
    )
    unmatched = (
        f"k WHERE NOT EXISTS (FROM t WHERE _is_current AND {same_key} AND {equal})"
    )
    return f"""(
    WITH t AS MATERIALIZED (FROM {target}), k AS MATERIALIZED (FROM {kept})
    SELECT {columns}, _valid_from, if(ends, {run_time}, _valid_to) AS _valid_to,
           _is_current AND NOT ends AS _is_current
    FROM (SELECT *, _is_current AND EXISTS (FROM k WHERE {same_key} AND NOT ({equal})) AS ends
          FROM t)
    UNION ALL {build_initial_load_sql(unmatched, columns, run_time)})"""


def _build_transaction_merge_sql(
    target: str, condition: str = "true", run_time: str = _RUN_TIME
) -> str:
    kept = latest("transactions_bronze", "transaction_id", condition)
    return build_merge_sql(
        target,
        kept,
        "transaction_id",
        TRANSACTION_VALUE_COLUMNS,
        _TRANSACTION_COLUMNS,
        run_time,
    )


_CLEAN_EVENTS = f"""(
    SELECT * REPLACE ({time_of("transaction_date")} AS transaction_date,
                      {to_money_sql("amount")} AS amount,
                      {money_of_text("discount_value")} AS discount_value,
                      lower(trim(customer_email, ' ')) AS customer_email)
    FROM events_bronze)"""

_AFTER_HIGH_WATER_MARK = """
    _ingestion_timestamp
        > (SELECT coalesce(max(_ingestion_timestamp), '-infinity') FROM events_silver)
"""

LATEST_EVENTS = f"""
SELECT {_EVENT_COLUMNS}, note, _ingestion_timestamp, _source_file, _record_hash
FROM events_bronze
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
"""

STANDARDIZED_EVENTS = f"""
SELECT id, _record_hash, transaction_date, amount, discount_value, customer_email, updated_at,
       _ingestion_date
FROM {_CLEAN_EVENTS}
"""

PARSED_SIGNUP_DATES = f"""
WITH tried AS (
    SELECT customer_id, signup_date AS signup_text,
           {time_of("signup_date")} AS a,
           {time_of("signup_date", "%Y-%m-%dT%H:%M:%S")} AS b,
           {time_of("signup_date", "%Y-%m-%d")} AS c,
           {time_of("signup_date", "%d/%m/%Y")} AS d
    FROM customers_bronze
)
SELECT customer_id, signup_text, coalesce(a, b, c, d) AS signup_date,
       CASE WHEN a NOTNULL THEN 1 WHEN b NOTNULL THEN 2 WHEN c NOTNULL THEN 3 WHEN d NOTNULL THEN 4
       END AS format_no
FROM tried
"""

_TRACKED_JSON = {
    "status": "to_json(status)",
    "amount": "amount",
    "customer_id": "customer_id",
    "updated_at": "to_json(strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'))",
}

EVENT_CHECKSUMS = f"""
SELECT id, _valid_from, {fingerprint_sql(_TRACKED_JSON)} AS _checksum FROM events_silver
"""

TRANSACTIONS_AS_OF = f"""
SELECT {_TRANSACTION_COLUMNS}, {_VALIDITY_COLUMNS}
FROM transactions_silver
WHERE _valid_from <= '2025-01-01' AND coalesce(_valid_to > '2025-01-01', true)
"""

INVALID_CUSTOMER_HISTORIES = """
WITH paired AS (
    SELECT *, lead(_valid_from) OVER (
        PARTITION BY customer_id ORDER BY _valid_from, _valid_to NULLS LAST) AS next_start
    FROM customers_silver
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS versions,
       count(*) FILTER (_is_current) AS current_rows,
       count(*) FILTER (_is_current = (_valid_to IS NOT NULL)) AS bad_flags,
       count(*) FILTER (_valid_to <= _valid_from) AS bad_periods,
       count(*) FILTER (coalesce(_valid_to, 'infinity') > next_start) AS overlap_count,
       count(*) FILTER (_valid_to < next_start) AS gap_count
FROM paired
GROUP BY customer_id
HAVING current_rows <> 1 OR bad_flags + bad_periods + overlap_count + gap_count > 0
"""

NEXT_EVENT_BATCH = f"""
SELECT *, max(_ingestion_timestamp) OVER () AS new_mark
FROM (SELECT id, _record_hash, _source_file, _ingestion_timestamp
      FROM events_bronze
      WHERE {_AFTER_HIGH_WATER_MARK}
      QUALIFY rank() OVER (ORDER BY _ingestion_timestamp) <= 100000)
"""

INITIAL_EVENT_LOAD = build_initial_load_sql(
    latest(_CLEAN_EVENTS, "id", "id <> ''"),
    f"{_EVENT_COLUMNS}, customer_email, transaction_date, _ingestion_timestamp",
)

MERGED_EVENTS = build_merge_sql(
    "events_silver",
    latest(_CLEAN_EVENTS, "id", f"id <> '' AND {_AFTER_HIGH_WATER_MARK}"),
    "id",
    _EVENT_TRACKED_COLUMNS,
    f"{_EVENT_COLUMNS}, customer_email, _ingestion_timestamp",
)

_LATEST_UPDATES = latest(
    _CLEAN_EVENTS, "id", "id <> ''", f"updated_at DESC NULLS LAST, {NEWEST_FIRST}"
)

MERGED_EVENTS_BY_UPDATE_TIME = build_merge_sql(
    "events_silver",
    f"""(FROM {_LATEST_UPDATES} AS n WHERE NOT EXISTS (
        FROM events_silver AS s
        WHERE s._is_current AND s.id = n.id
          AND s.updated_at > coalesce(n.updated_at, '-infinity')))""",
    "id",
    _EVENT_TRACKED_COLUMNS,
    f"{_EVENT_COLUMNS}, _ingestion_timestamp",
)

REBUILT_EVENT_HISTORY = f"""
WITH starts AS (
    SELECT *, _ingestion_date + INTERVAL 26 HOUR AS _valid_from
    FROM {latest(_CLEAN_EVENTS, "id, _ingestion_date", "id <> ''")}
    QUALIFY ({_EVENT_TRACKED_COLUMNS}) IS DISTINCT FROM
            lag(({_EVENT_TRACKED_COLUMNS})) OVER (PARTITION BY id ORDER BY _ingestion_date)
)
SELECT {_EVENT_COLUMNS}, _ingestion_timestamp, _valid_from,
       lead(_valid_from) OVER (PARTITION BY id ORDER BY _valid_from) AS _valid_to,
       _valid_to IS NULL AS _is_current
FROM starts
"""

_CUSTOMER_PRODUCT_KEY = "customer_id, product_id"

CUSTOMER_PRODUCT_VERSIONS = build_merge_sql(
    build_initial_load_sql(
        latest(
            "events_bronze",
            _CUSTOMER_PRODUCT_KEY,
            "_ingestion_timestamp < '2025-06-08'",
        ),
        f"{_CUSTOMER_PRODUCT_KEY}, id, status, channel",
        "TIMESTAMP '2025-06-08 02:00:00'",
    ),
    latest(
        "events_bronze", _CUSTOMER_PRODUCT_KEY, "_ingestion_timestamp >= '2025-06-08'"
    ),
    _CUSTOMER_PRODUCT_KEY,
    "status, channel",
    f"{_CUSTOMER_PRODUCT_KEY}, id, status, channel",
)

_CLEAN_CUSTOMERS = (
    "(SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM customers_bronze)"
)

MERGED_CUSTOMERS = build_merge_sql(
    "(SELECT *, NULL::BOOLEAN AS newsletter FROM customers_silver)",
    latest(_CLEAN_CUSTOMERS, "customer_id"),
    "customer_id",
    "full_name, email, region, tier",
    "customer_id, full_name, email, region, tier, updated_at, newsletter",
)

MERGED_TRANSACTIONS = _build_transaction_merge_sql("transactions_silver")

TRANSACTION_MERGE_COUNTS = f"""
WITH kept AS (
    SELECT transaction_id, ({TRANSACTION_VALUE_COLUMNS}) AS offered
    FROM {latest("transactions_bronze", "transaction_id")}
), held AS (
    SELECT transaction_id, ({TRANSACTION_VALUE_COLUMNS}) AS stored, 1 AS found
    FROM transactions_silver WHERE _is_current
), compared AS (
    SELECT count(found) AS matches,
           count(found) FILTER (stored IS NOT DISTINCT FROM offered) AS equal
    FROM kept LEFT JOIN held USING (transaction_id)
    GROUP BY kept.transaction_id
)
SELECT (SELECT count(*) FROM transactions_bronze) AS source_rows,
       (SELECT count(*) - count(transaction_id) FROM transactions_bronze) AS rejected_rows,
       (SELECT count(transaction_id) FROM transactions_bronze) - count(*) AS superseded_rows,
       count(*) FILTER (matches = 0) AS inserted,
       count(*) FILTER (matches > 0 AND equal = 0) AS updated,
       count(*) FILTER (equal > 0) AS unchanged,
       coalesce(sum(matches - equal), 0)::BIGINT AS closed,
       (SELECT count(*) FROM transactions_silver) + count(*) FILTER (equal = 0) AS target_rows
FROM compared
"""


def _build_batched_merge_sql(number: int) -> str:
    if number == 0:
        return "transactions_silver"
    in_batch = f"""_ingestion_timestamp > (SELECT mark FROM marks WHERE batch = {number - 1})
        AND _ingestion_timestamp <= (SELECT mark FROM marks WHERE batch = {number})"""
    run_time = f"{_RUN_TIME} + INTERVAL {number} MINUTE"
    return _build_transaction_merge_sql(
        _build_batched_merge_sql(number - 1), in_batch, run_time
    )


CAUGHT_UP_TRANSACTIONS = f"""
WITH RECURSIVE times AS (
    SELECT DISTINCT _ingestion_timestamp AS at_time, count(*) OVER () AS total,
           count(*) OVER (ORDER BY _ingestion_timestamp) AS so_far
    FROM transactions_bronze
), marks(batch, mark, taken) AS (
    SELECT 0, TIMESTAMP '-infinity', 0::BIGINT
    UNION ALL
    SELECT batch + 1, min(at_time), min(so_far)
    FROM marks JOIN times ON so_far > taken AND so_far >= least(taken + ceil(total / 4), total)
    GROUP BY batch
)
FROM {_build_batched_merge_sql(4)}
"""

RELOADED_TRANSACTIONS = _build_transaction_merge_sql(
    build_initial_load_sql(
        latest(
            "transactions_bronze",
            "transaction_id",
            "_ingestion_timestamp < '2025-06-28'",
        ),
        _TRANSACTION_COLUMNS,
        "TIMESTAMP '2025-06-28 02:00:00'",
    ),
    "_ingestion_timestamp >= '2025-06-28'",
    "TIMESTAMP '2025-07-01 03:00:00'",
)
