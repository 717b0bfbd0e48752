"""Station groups against the best of all divisions.  All stations and rentals are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from dockflow.plans.usage_groups import usage_groups

DEMAND = "stt_id string, hh string, day_type string, avg_rent_cnt double"


def rows_of(profiles: dict[str, dict]) -> list[tuple]:
    return [(s, f"{h:02d}", t, float(n)) for s, hours in profiles.items() for (h, t), n in hours.items()]


def cost(points: np.ndarray) -> float:
    return float(((points - points.mean(axis=0)) ** 2).sum())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_are_nearly_the_best_possible(spark, seed):
    rng = random.Random(seed)
    profiles = {f"S{i}": {(h, t): rng.choice([0, 1, 2, 9]) + 0.1 for h in (7, 8, 18) for t in ("WEEKDAY", "HOLIDAY_OR_WEEKEND")} for i in range(8)}
    got = usage_groups(spark.createDataFrame(rows_of(profiles), DEMAND), groups=3).collect()
    points = np.array([[v / sum(p.values()) for v in p.values()] for p in profiles.values()])
    best = min(sum(cost(points[np.array(d) == g]) for g in range(3)) for d in itertools.product(range(3), repeat=8) if len(set(d)) == 3)
    assert len(got) == 8 and {r.group_no for r in got} == {1, 2, 3}
    assert sum(r.distance ** 2 for r in got) <= 1.05 * best + 1e-12
    sizes = [sum(r.group_no == g for r in got) for g in (1, 2, 3)]
    assert sizes == sorted(sizes, reverse=True)
    of = {r.stt_id: r.group_no for r in got}
    divided = sum(cost(points[[of[s] == g for s in profiles]]) for g in (1, 2, 3))
    assert divided == pytest.approx(sum(r.distance ** 2 for r in got))


def test_few_habits_are_a_group_each_however_busy_the_stations(spark):
    early, late = {(7, "WEEKDAY"): 1, (8, "WEEKDAY"): 2}, {(18, "WEEKDAY"): 1}
    profiles = {"A": early, "B": {k: v * 7 for k, v in early.items()}, "C": late, "D": {(9, "WEEKDAY"): 0}}
    got = usage_groups(spark.createDataFrame(rows_of(profiles), DEMAND)).collect()
    assert sorted((r.stt_id, r.group_no, round(r.distance, 9)) for r in got) == [("A", 1, 0), ("B", 1, 0), ("C", 2, 0)]
    assert usage_groups(spark.createDataFrame([], DEMAND)).count() == 0
