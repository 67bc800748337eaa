"""Listening peaks, users in common between months and neighbouring artists."""

from __future__ import annotations

import random

import pytest

from starmart.operators.nearby import nearest_places
from starmart.plans import listeners, places, reference_sql
from starmart.sources import tables
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("module, name", [(listeners, "peak_concurrent_listeners"),
                                          (places, "nearest_artists")])
def test_results_match_reference(spark, folder, module, name, request):
    source = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, name)(spark, source), duck(source), reference_sql(name))


@pytest.mark.parametrize("size, allowed", [(8192, 0.0), (100, 0.25)])
def test_shared_users_follow_from_daily_summaries(spark, sf001, size, allowed):
    log = tables.listen_events(spark, sf001)
    exact = {r[:2]: r[2:] for r in duck(sf001).sql(reference_sql("shared_users_by_month")).fetchall()}
    summaries = listeners.daily_user_summaries(log, size)
    assert max(len(r.users) for r in summaries.collect()) <= size
    got = listeners.shared_users(summaries, size).collect()
    assert {(r.month, r.other_month) for r in got} == set(exact)
    for r in got:
        either, both = exact[r.month, r.other_month]
        assert abs(r.approx_either - either) <= allowed * either
        assert abs(r.approx_both - both) <= allowed * either
    again = listeners.daily_user_summaries(log.union(log).repartition(3), size)
    assert sorted(map(str, again.collect())) == sorted(map(str, summaries.collect()))


def test_neighbours_across_poles_meridian_and_crowded_places(spark):
    from math import asin, cos, radians, sin, sqrt
    draw = random.Random(4)
    spots = [(draw.choice([-90.0, 89.9, 0.0, 45.0]), draw.choice([-180.0, 180.0, 179.9, 0.0, -0.0]))
             for _ in range(30)] + [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(30)]
    rows = [(f"a{i:02}", *s) for i, s in enumerate(spots)] + [(f"b{i:02}", 45.0, 9.0) for i in range(40)]
    rows += [("a00", 45.0, 9.0), ("a01", 1.0, 1.0), rows[5]]

    def distance(a, b):
        (p, q), (r, s) = [map(radians, x) for x in (a, b)]
        part = sin(abs(p - r) / 2) ** 2 + cos(p) * cos(r) * sin(abs(q - s) / 2) ** 2
        return 2 * 6371 * asin(sqrt(min(1, part)))

    held: dict = {}
    for owner, *spot in rows:
        held.setdefault(owner, []).append(spot)
    got: dict = {}
    for r in nearest_places(spark.createDataFrame(rows, "owner string, latitude double, longitude double"),
                            3).orderBy("owner", "rank").collect():
        got.setdefault(r.owner, []).append((r.other, r.distance_km))
    for owner, spots in held.items():
        all_others = {o: min(distance(a, b) for a in spots for b in held[o]) for o in held if o != owner}
        best = sorted(all_others.values())[:3]
        assert [d for _, d in got[owner]] == pytest.approx(best, abs=1e-3)
        assert all(all_others[o] == pytest.approx(d, abs=1e-3) for o, d in got[owner])
