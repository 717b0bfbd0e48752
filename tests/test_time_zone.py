"""Results do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from dockflow.plans import feed_quality, flows


def _instants(df):
    rows = []
    for r in df.collect():
        rows.append(tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in r))
    return sorted(rows, key=repr)


def test_flows_and_hours_are_zone_independent(spark, sf0001):
    jobs = [flows.station_flows, feed_quality.feed_hourly_volume, feed_quality.ingest_delay_percentiles]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_instants(job(spark, sf0001)) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        other = [_instants(job(spark, sf0001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
