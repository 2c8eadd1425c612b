"""Planning jobs equal a plain computation that takes one step at a time."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from sitescore.operators.coverage import places_to_serve_all
from sitescore.operators.repeats import near_repeats


def _miles(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    h = math.sin(math.radians(lat1 - lat2) / 2) ** 2
    h += math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon1 - lon2) / 2) ** 2
    return 3956.0 * 2 * math.asin(math.sqrt(min(1.0, h)))


def _greedy(spots, miles=0.25):
    """(lat, lon, served) in the order of choice, from {point: requests}."""
    reach = {p: {q for q in spots if abs(p[0] - q[0]) < 0.01 and _miles(p, q) <= miles} for p in spots}
    left, plan = dict(spots), []
    while left:
        served = {p: sum(left.get(q, 0) for q in near) for p, near in reach.items()}
        best = min(spots, key=lambda p: (-served[p], p))
        plan.append((*best, served[best]))
        for q in reach[best]:
            left.pop(q, None)
    return plan


@pytest.mark.parametrize("seed", range(3))
def test_places_are_chosen_as_one_after_another(spark, seed):
    draw = random.Random(seed)
    spots = {
        (37.75 + draw.randrange(12) * 0.0017, -122.42 + draw.randrange(12) * 0.0021): draw.choice([1, 1, 1, 2, 40]) for _ in range(60)
    }
    frame = spark.createDataFrame([("sf", *p, n) for p, n in spots.items()], "city string, lat double, lon double, n long")
    plan = places_to_serve_all(frame, 0.25).orderBy("position").collect()
    assert [(r["lat"], r["lon"], r["served"]) for r in plan] == _greedy(spots)
    assert [r["position"] for r in plan] == list(range(1, len(plan) + 1))


def test_no_open_request_needs_no_place(spark):
    frame = spark.createDataFrame([], "city string, lat double, lon double, n long")
    assert places_to_serve_all(frame, 0.25).collect() == []


def _in_turn(wishes):
    """{rider: choice}, taking riders one by one."""
    taken, got, mine = defaultdict(int), {}, defaultdict(list)
    for w in wishes:
        mine[(w["day"], w["turn"], w["request_id"])].append(w)
    for (day, _, rider), own in sorted(mine.items()):
        for w in sorted(own, key=lambda w: w["choice"]):
            if taken[day, w["site_key"]] < w["room"]:
                taken[day, w["site_key"]] += 1
                got[rider] = w["choice"]
                break
    return got


def test_near_repeats_count_pairs_at_the_edges_of_bands(spark):
    here, near, far = (37.75, -122.42), (37.7505, -122.42), (37.753, -122.42)
    first = dt.date(2015, 2, 27)
    rows = [(*here, first), (*here, first), (*here, first + dt.timedelta(7)), (*near, first + dt.timedelta(28)), (*far, first - dt.timedelta(8))]
    out = near_repeats(spark.createDataFrame(rows, "lat double, lon double, day date"), {"0.1 mile": 0.1, "0.25 mile": 0.25}, [7, 14, 28])
    pairs = {(r["distance_band"], r["max_days"]): r["pairs"] for r in out.collect()}
    assert len(pairs) == 9
    assert {k: n for k, n in pairs.items() if n} == {
        ("same point", 7): 3,  # two on one day, each with the one a week later
        ("0.1 mile", 28): 3,
        ("0.25 mile", 14): 2,
        ("0.25 mile", 28): 1,
    }


def _shuffled_rows(plan) -> int:
    """Rows that the exchanges of a finished plan have written."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_rows(plan.plan())
    children = plan.children()
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_near_repeats_do_not_copy_a_busy_place_for_each_place_nearby(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables must shuffle as large ones do
    thefts = [(0, day) for day in range(300)] + [(place, 7 * place) for place in range(1, 31)] + [(5, 35), (0, 3)]
    start = dt.date(2015, 1, 1)
    rows = [(37.75 + place / 10_000, -122.42, start + dt.timedelta(day)) for place, day in thefts]
    out = near_repeats(session.createDataFrame(rows, "lat double, lon double, day date"), {"0.1 mile": 0.1, "0.25 mile": 0.25}, [7, 14, 28])

    want = Counter()
    for (a, day), (b, other) in itertools.combinations(thefts, 2):
        band = "same point" if a == b else "0.1 mile" if abs(a - b) <= 14 else "0.25 mile"
        want[band, next((most for most in (7, 14, 28) if abs(day - other) <= most), None)] += 1
    assert {(r["distance_band"], r["max_days"]): r["pairs"] for r in out.collect()} == {k: n for k, n in want.items() if k[1]}
    assert _shuffled_rows(out._jdf.queryExecution().executedPlan()) < 5_000  # 31 places with 330 days in all
