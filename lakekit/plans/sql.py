"""DuckDB reference queries that the tests compare with the cross-layer pipelines' output."""

from lakekit.bronze.sql import VALIDATED_EVENTS
from lakekit.functions.sql import to_money_sql
from lakekit.gold.sql import TOTALS_AFTER_REBUILD
from lakekit.silver.sql import latest, build_merge_sql

_VALID_EVENTS = f"""(
    SELECT * REPLACE ({to_money_sql("amount")} AS amount)
    FROM ({VALIDATED_EVENTS}) WHERE len(failed) = 0)"""
_LATEST_EVENTS = latest(
    _VALID_EVENTS, "id", order="ingestion_date DESC, source_file DESC, line_no DESC"
)
_TRACKED_COLUMNS = "status, amount, customer_id, updated_at"
_MERGED_EVENTS = build_merge_sql(
    "events_silver",
    _LATEST_EVENTS,
    "id",
    _TRACKED_COLUMNS,
    f"id, event_time, {_TRACKED_COLUMNS}",
)

LANDED_EVENT_REVENUE = f"""
SELECT event_time::DATE AS event_date, status, count(*) AS event_count,
       sum(amount)::DECIMAL(28,2) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM {_LATEST_EVENTS}
GROUP BY ALL
"""

LANDED_LINE_RECONCILIATION = f"""
SELECT lines.source_system, lines.ingestion_date::DATE AS arrival_date, count(*) AS landed,
       count(*) FILTER (judged.failed IS NULL) AS blank,
       count(*) FILTER (len(judged.failed) > 0) AS quarantined,
       count(*) FILTER (len(judged.failed) = 0 AND kept.id IS NULL) AS superseded,
       count(kept.id) AS loaded
FROM landing_events AS lines
LEFT JOIN ({VALIDATED_EVENTS}) AS judged USING (source_file, line_no)
LEFT JOIN {_LATEST_EVENTS} AS kept USING (source_file, line_no)
GROUP BY ALL
"""


def nightly_outcomes(gate_filter: str) -> str:
    """Build the SQL for the expected stage outcomes of an uninterrupted nightly run.

    `gate_filter` is a SQL predicate that selects the versions checked by the quality gate.
    """
    return f"""
    WITH versions AS {_MERGED_EVENTS},
    gate AS (
        SELECT count(*) AS checked,
               count(DISTINCT id) = checked AND count(event_time) = checked
                   AND count(*) FILTER (amount NOT BETWEEN 0 AND 1000000) = 0
                   AND checked BETWEEN 1 AND 100000000 AS passed
        FROM versions WHERE {gate_filter}
    ), labelled AS (FROM transactions_features WHERE _is_current AND is_fraud IN (0, 1))
    SELECT 'ingest_bronze' AS stage, 'succeeded' AS status, count(*) AS row_count FROM {_VALID_EVENTS}
    UNION ALL SELECT 'transform_silver', 'succeeded', count(*) FROM versions
    UNION ALL SELECT 'build_gold', 'succeeded', sum(row_count)::BIGINT FROM ({TOTALS_AFTER_REBUILD})
    UNION ALL SELECT 'data_quality_gate', if(passed, 'succeeded', 'failed'), checked FROM gate
    UNION ALL SELECT 'train_model', if(passed, 'succeeded', 'skipped'),
                     if(passed, (SELECT count(*) FROM labelled), NULL) FROM gate
    UNION ALL SELECT 'maintenance', 'succeeded',
                     count(*) + (SELECT count(*) FROM transactions_silver) FROM versions
    """


NIGHTLY_OUTCOMES = nightly_outcomes("_is_current")
