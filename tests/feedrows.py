"""Builders for small raw feed tables written by tests.

All stations, names and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

FEED_DDL = ("topic STRING, msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
            "msg_key BINARY, msg_value BINARY")


def record(offset: int, station, poll: str | None, count, arrival: dt.datetime | None = None,
           partition: int = 0, extra: dict | None = None, raw_key: str | None = None):
    """One raw feed row; ``count`` is put into the value JSON as given (int, text, None)."""
    key = raw_key if raw_key is not None else json.dumps(
        {k: v for k, v in (("STT_ID", station), ("CRT_DTTM", poll)) if v is not None})
    value = {"STT_NM": f"Station {station}", "TOT_RACK_CNT": 20, "STT_LTTD": "37.5",
             "STT_LGTD": "127.0"}
    if count != "absent":
        value["TOT_PRK_CNT"] = count
    value.update(extra or {})
    if arrival is None:
        try:
            arrival = (dt.datetime.strptime(poll, "%Y-%m-%d %H:%M:%S") - dt.timedelta(hours=9)
                       + dt.timedelta(seconds=1))
        except (TypeError, ValueError):
            arrival = dt.datetime(2024, 1, 1)
    return ("bike.station-snapshots", partition, offset, arrival, key.encode(),
            json.dumps(value).encode())


def write_tables(spark, folder: str, feed_rows: list, holidays: list[tuple[str, str]] | None = None,
                 districts: list[tuple[str, str]] | None = None) -> str:
    spark.createDataFrame(feed_rows, FEED_DDL).write.parquet(os.path.join(folder, "station_feed.parquet"))
    spark.createDataFrame(holidays or [("20240101", "New year")],
                          "holiday_ymd STRING, holiday_name STRING").write.parquet(
        os.path.join(folder, "holiday_calendar.parquet"))
    spark.createDataFrame(districts or [("A", "North")], "stt_id STRING, district STRING").write.parquet(
        os.path.join(folder, "station_districts.parquet"))
    return folder


# The golden sequence: (poll time, station, count, expected rent, expected return);
# None for the expectations means no flow row.
GOLDEN = [
    ("2024-01-05 23:59:30", "A", 10, None, None),
    ("2024-01-05 23:59:30", "B", 5, None, None),
    ("2024-01-05 23:59:45", "A", 7, 3, 0),
    ("2024-01-05 23:59:45", "B", 8, 0, 3),
    ("2024-01-05 23:59:45", "C", 4, 0, 0),
    ("2024-01-06 00:00:00", "A", None, 0, 0),
    ("2024-01-06 00:00:00", "C", 4, 0, 0),
    ("2024-01-06 00:00:00", None, 9, None, None),
    ("2024-01-06 00:00:15", "A", 9, 0, 2),
    ("2024-01-06 00:00:15", "B", 6, 2, 0),
    ("2024-01-06 00:10:15", "A", 8, 1, 0),
    ("2024-01-06 00:20:16", "A", 2, None, None),
    ("2024-01-06 00:20:31", "A", 3, 0, 1),
    ("2024-01-06 00:20:31", "B", 1, 0, 0),
]


def golden_rows():
    return [record(i, st, poll, cnt) for i, (poll, st, cnt, _, _) in enumerate(GOLDEN)]
