"""Songs heard together, against reference SQL and with long sessions cut into blocks."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import pytest

from starmart.operators import similar_sets
from starmart.operators.similar_sets import nearest_by_sets
from starmart.plans import affinity, reference_sql
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_songs_played_together_match_reference(spark, folder, request):
    source = request.getfixturevalue(folder)
    df = affinity.songs_played_together(spark, source)
    assert_same_rows(df, duck(source), reference_sql("songs_played_together"))


@pytest.mark.parametrize("block", [2, 500])
def test_neighbours_by_sets_equal_all_pairs(spark, block):
    draw = random.Random(block)
    # Made-up sets: one holds most items, and one item is in most sets.
    rows = [(f"i{i}", s) for s in range(30) for i in draw.sample(range(40), 5)]
    rows += [(f"i{i}", 99) for i in range(60)] + [("i0", s) for s in range(25)]
    rows += [(None, 1), ("i1", None), ("alone", 500), rows[0]]
    held = defaultdict(set)
    for item, s in rows:
        if item is not None and s is not None:
            held[item].add(s)
    found = defaultdict(list)
    for a, b in itertools.permutations(held, 2):
        if shared := len(held[a] & held[b]):
            found[a].append((-shared / len(held[a] | held[b]), b, shared))
    expected = sorted((a, rank, b, n, -s) for a, near in found.items()
                      for rank, (s, b, n) in enumerate(sorted(near)[:4], 1))
    got = nearest_by_sets(spark.createDataFrame(rows, "item string, s int"), ["item"], "s", 4, block)
    assert sorted((r.item, r.rank, r.other.item, r.n_shared, r.similarity)
                  for r in got.collect()) == expected


def test_pairs_are_plain_numbers_formed_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "PAIRS_PER_TASK", 10)
    held = spark.createDataFrame([(s, i, 4) for s in range(4) for i in range(8)],
                                 "held_by int, id long, n long")
    pairs = similar_sets.shared_sets(held)
    assert {kind for _, kind in pairs.dtypes} == {"bigint"}
    assert sorted(map(tuple, pairs.collect())) == [
        (a, 4, b, 4, 4) for a, b in itertools.combinations(range(8), 2)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    # Four sets of 28 pairs, ten to a task.
    assert re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan) == ["12", "12"]
