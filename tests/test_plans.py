"""Tests for end-to-end pipelines across the bronze, silver and gold layers, including reruns."""

from lakekit.plans import queries, sql
from lakekit.plans.landing import EventFlow
from lakekit.sources.feeds import LineFiles
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    parametrize_queries,
    write_landing_file,
)

NIGHTLY_RUN_TIME = at("2025-07-01 02:00")


@parametrize_queries(
    {
        queries.landed_event_revenue: sql.LANDED_EVENT_REVENUE,
        queries.landed_line_accounts: sql.LANDED_LINE_RECONCILIATION,
    }
)
def test_queries_match_reference_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_rerun_is_idempotent_and_ingests_new_files(warehouse, tmp_path):
    def run_pipeline():
        flow = EventFlow(
            LineFiles(str(tmp_path / "landing")), warehouse, NIGHTLY_RUN_TIME
        )
        return flow.to_bronze(), flow.to_silver(), flow.to_gold()

    def make_event(amount):
        return {"id": "a", "event_time": "2025-06-18T23:59:59Z", "amount": amount}

    write_landing_file(tmp_path, "landing/1.json", make_event(9), make_event(1))
    assert run_pipeline() == run_pipeline() == (2, 1, 1)
    assert_rows_equal(
        warehouse.table("event_revenue").read().select("total_revenue"), [(1,)]
    )
    write_landing_file(tmp_path, "landing/2.json", make_event(5))
    assert run_pipeline() == (3, 2, 1)
    assert_rows_equal(
        warehouse.table("event_revenue").read().select("total_revenue"), [(5,)]
    )
