"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from tarmac.plans import flights, staff, warehouse


def _plan(df, mode: str = "extended") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_fact_dedups_segments_on_flight_and_ticket(spark, mid_dir):
    plan = _plan(warehouse.fact_flights_job(spark, mid_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Raw segment and pass rows are only ever shuffled on (flight_id, ticket_no).
    assert any("ticket_no" in e and "flight_id" in e for e in exchanges)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ticket_flights" in line]
    assert scans and all("fare_conditions" not in line.split("]")[0] for line in scans)  # pruned


def test_status_filter_pushes_the_date_window(spark, mid_dir):
    plan = _plan(flights.flight_status_filter_job(spark, mid_dir), "formatted")
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters:"))
    assert "GreaterThanOrEqual(scheduled_departure" in pushed and "LessThan(scheduled_departure" in pushed


def test_department_statistics_use_aggregates_not_windows(spark, mid_dir):
    for job in (staff.department_top_earners_job, staff.recent_hires_above_department_average_job):
        plan = _plan(job(spark, mid_dir))
        assert "Window" not in plan
        assert "HashAggregate" in plan
