"""Random feeds against a row-by-row model of the flow rules.

The model walks poll times oldest first, exactly as the rules read: reset on a
silence over 600 s, seed polls only set state, a null count keeps the old
value, a new station gives zeros.  The feeds are made up by the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from dockflow.plans import flows
from tests.feedrows import record, write_tables

BASE = dt.datetime(2024, 1, 5, 22, 0, 0)


def model_flows(readings):
    """readings: (time, station, count) with unique (station, time); returns {(station, time): (rent, ret)}."""
    by_time = {}
    for t, st, cnt in readings:
        by_time.setdefault(t, []).append((st, cnt))
    state, out, prev_time, seeded = {}, {}, None, False
    for t in sorted(by_time):
        if prev_time is None or (t - prev_time).total_seconds() > 600:
            state, seeded = {}, False
        emit = seeded
        for st, cnt in by_time[t]:
            if emit:
                old = state.get(st)
                diff = old - cnt if old is not None and cnt is not None else 0
                out[(st, t)] = (max(diff, 0), max(-diff, 0))
        for st, cnt in by_time[t]:
            if cnt is not None:
                state[st] = cnt
        seeded, prev_time = True, t
    return out


def random_feed(rng: random.Random):
    stations = [f"S{i}" for i in range(rng.randint(1, 4))]
    t, readings = BASE, []
    for _ in range(rng.randint(1, 25)):
        t += dt.timedelta(seconds=rng.choice([15, 150, 599, 600, 601, 3600, 86700]))
        for st in stations:
            if rng.random() < 0.75:
                readings.append((t, st, rng.choice([None, 0, 1, 5, 9, 12])))
    return readings


def test_flows_match_the_row_by_row_model(spark, scratch_dir):
    rng = random.Random(7)
    for case in range(6):
        readings = random_feed(rng)
        rows = [record(i, st, t.strftime("%Y-%m-%d %H:%M:%S"), cnt) for i, (t, st, cnt) in enumerate(readings)]
        folder = write_tables(spark, os.path.join(scratch_dir, f"case{case}"), rows)
        got = {(r.stt_id, r.crt_dttm): (r.rent_cnt, r.return_cnt)
               for r in flows.station_flows(spark, folder).collect()}
        assert got == model_flows(readings), case
