"""The best items of each user, without scoring all pairs, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.operators import best_products


@pytest.mark.parametrize("lowest", [0.0, -1.0])
def test_best_unseen_items_equal_those_of_all_pairs(spark, lowest):
    draw = np.random.default_rng(5)
    users = draw.uniform(lowest, 1, (60, 4)).astype("f4")
    items = (draw.uniform(lowest, 1, (300, 4)) * draw.uniform(0, 1, (300, 1)) ** 3).astype("f4")
    items[200:220] = items[:20]  # ties
    scores = (users.astype("f8") @ items.T.astype("f8")).astype("f4")
    # User 0 has seen nearly all of the longest items, user 1 all items but three.
    seen = {(u, int(i)) for u in range(60) for i in draw.choice(300, 5)}
    seen |= {(0, int(i)) for i in np.argsort(-np.linalg.norm(items, axis=1))[:45]}
    seen |= {(1, i) for i in range(297)}
    seen -= {(1, i) for i in range(297, 300)}
    expected = {(u, n, i) for u in range(60) for n, i in enumerate(sorted(
        (i for i in range(300) if (u, i) not in seen), key=lambda i: (-scores[u, i], i))[:5], 1)}

    table = lambda rows: spark.createDataFrame(
        [(n, row.tolist()) for n, row in enumerate(rows)], "id int, features array<float>")
    found = best_products.best_unseen(table(users), table(items), spark.createDataFrame(
        sorted(seen), "user_id int, item int"), 5, per_shard=40, per_tile=16)
    assert {(r["user_id"], r["rank"], r["item"]) for r in found.collect()} == expected


def test_few_pairs_are_searched(spark, monkeypatch):
    # A long tail of short items: every list is found among the 20 longest.
    items = spark.range(2000).selectExpr(
        "cast(id as int) id", "array(cast(1 / (1 + id) as float), cast(1 / (2 + id) as float)) features")
    users = spark.range(50).selectExpr(
        "cast(id as int) id", "array(cast(1 + id as float), cast(2 as float)) features")
    searched = []
    keep = best_products.stored
    monkeypatch.setattr(best_products, "stored", lambda df, label: (
        searched.append((label, out := keep(df, label))) or out))
    none = spark.createDataFrame([], "user_id int, item int")
    found = best_products.best_unseen(users, items, none, 10, per_shard=20)
    assert found.count() == 500
    assert dict(searched)["searches"].count() == 50  # of 5,000 pairs of a user and a shard
