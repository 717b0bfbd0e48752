"""The flow rules on small hand-built feeds, checked value by value."""

from __future__ import annotations

import datetime as dt

from dockflow.plans import feed_quality, flows, model, stats
from tests.feedrows import GOLDEN, golden_rows, record, write_tables


def _flows(spark, folder):
    rows = flows.station_flows(spark, folder).collect()
    return {(r.stt_id, r.crt_dttm.strftime("%Y-%m-%d %H:%M:%S")): (r.rent_cnt, r.return_cnt, r.lst_prk_cnt, r.ymd, r.hh)
            for r in rows}


def test_golden_sequence(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, golden_rows())
    got = _flows(spark, folder)
    want = {(st, poll): (rent, ret) for poll, st, cnt, rent, ret in GOLDEN if rent is not None}
    assert {k: v[:2] for k, v in got.items()} == want
    assert got[("A", "2024-01-06 00:00:00")][2] is None
    assert got[("A", "2024-01-06 00:00:15")][3:] == ("20240106", "00")
    assert got[("A", "2024-01-05 23:59:45")][3:] == ("20240105", "23")


def test_golden_statistics(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, golden_rows())
    got = {(r.stt_id, r.hh, r.day_type): (r.sum_prk_cnt, r.total_data_cnt)
           for r in stats.hourly_occupancy_stats(spark, folder).collect()}
    # 2024-01-06 is a Saturday, 2024-01-05 a Friday.
    assert got[("A", "00", "HOLIDAY_OR_WEEKEND")] == (20, 3)
    assert got[("B", "00", "HOLIDAY_OR_WEEKEND")] == (7, 2)
    assert got[("C", "00", "HOLIDAY_OR_WEEKEND")] == (4, 1)
    assert got[("A", "23", "WEEKDAY")] == (7, 1)


def test_repeats_bad_times_and_station_named_nothing(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 5, 1, 0, 0)
    rows = [
        record(0, "nothing", "2024-01-05 10:00:00", 10),
        record(1, "nothing", "2024-01-05 10:02:30", 7, arrival=t0),
        # A second copy of the same station and time that arrives later with another count.
        record(2, "nothing", "2024-01-05 10:02:30", 1, arrival=t0 + dt.timedelta(seconds=5)),
        record(3, "X", "2024-13-05 10:02:30", 4),
        record(4, "X", None, 4),
        record(5, None, None, 4, raw_key="not json"),
        record(6, "nothing", "2024-01-05 10:20:00", 3),
        record(7, "nothing", "2024-01-05 10:22:30", 4),
    ]
    folder = write_tables(spark, scratch_dir, rows)
    got = _flows(spark, folder)
    assert got[("nothing", "2024-01-05 10:02:30")][:2] == (3, 0)
    assert ("nothing", "2024-01-05 10:20:00") not in got          # seed after the gap
    assert got[("nothing", "2024-01-05 10:22:30")][:2] == (0, 1)
    reasons = {r.msg_offset: r.reason for r in feed_quality.feed_quarantine(spark, folder).collect()}
    assert reasons == {2: "repeat", 3: "bad_time", 4: "bad_time", 5: "no_station"}


def test_count_encodings(spark, scratch_dir):
    counts = [7, "7", "7.9", "x", "absent", None, "", "-3", "007", 2**31, 7.5]
    rows = [record(i, f"S{i}", "2024-01-05 10:00:00", c) for i, c in enumerate(counts)]
    folder = write_tables(spark, scratch_dir, rows)
    got = {r.msg_offset: r.tot_prk_cnt for r in feed_quality.decoded_snapshots(spark, folder).collect()}
    assert [got[i] for i in range(len(counts))] == [7, 7, None, None, None, None, None, -3, 7, None, None]
    formats = {r.count_format: r.records for r in feed_quality.count_format_report(spark, folder).collect()}
    assert formats == {"number": 3, "digit_text": 2, "decimal_text": 1, "other_text": 3,
                       "absent": 1, "json_null": 1}


def test_day_types(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, golden_rows())
    days = spark.createDataFrame([("20240101",), ("20240102",), ("20240106",), ("junk",), (None,)], "ymd STRING")
    from dockflow.functions.calendar import with_day_type
    got = {r.ymd: r.day_type for r in with_day_type(days, model.holidays(spark, folder)).collect()}
    assert got == {"20240101": "HOLIDAY_OR_WEEKEND", "20240102": "WEEKDAY", "20240106": "HOLIDAY_OR_WEEKEND",
                   "junk": "WEEKDAY", None: "WEEKDAY"}
