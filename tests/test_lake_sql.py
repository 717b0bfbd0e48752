"""The ad-hoc dashboard query agrees with the jobs it summarises."""

from __future__ import annotations

from dockflow.plans import flows, lake, stats


def test_dashboard_agrees_with_hourly_report_and_calendar(spark, sf001):
    board = {(r.ymd, r.hh): r for r in lake.lake_adhoc_sql(spark, sf001).collect()}
    hourly = {(r.ymd, r.hh): r for r in flows.hourly_flow_report(spark, sf001).collect()}
    assert board.keys() == hourly.keys()
    for key, row in board.items():
        h = hourly[key]
        assert (row.rentals, row.returns, row.stations) == (h.rent_total, h.return_total, h.stations)
    types = {r.ymd: r.day_type for r in stats.day_type_calendar(spark, sf001).collect()}
    assert all(row.day_type == types[ymd] for (ymd, _), row in board.items())
    assert all(row.mean_parked is None or row.mean_parked >= 0 for row in board.values())


def test_lake_sql_runs_analyst_queries_by_table_name(spark, sf001):
    f = flows.station_flows(spark, sf001)
    out = lake.lake_sql(spark, "SELECT count(*) AS n FROM bicycle_rent_info WHERE rent_cnt > 0",
                        {"bicycle_rent_info": f})
    assert out.collect()[0].n == f.where("rent_cnt > 0").count()
