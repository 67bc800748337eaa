"""Graph jobs against brute-force computations in numpy and Python."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from starmart.operators import graph as operators
from starmart.plans import graph


def _plays(source: str) -> pd.DataFrame:
    log = pd.read_parquet(os.path.join(source, "listen_events.parquet"))
    ev = log.drop(columns=["source_file"]).drop_duplicates()
    return ev[ev["page"] == "NextSong"]


def _pagerank_brute_force(plays: pd.DataFrame, d: float = 0.85) -> dict[str, float]:
    # Plays of a session in item order; exact ties broken by the remaining columns in the
    # order the library uses.
    order = ["session_id", "item_in_session", "ts", "artist", "song", "user_id", "level",
             "length", "location", "user_agent", "registration", "auth", "first_name",
             "last_name", "gender", "method", "status"]
    p = plays.sort_values(order, na_position="first", kind="mergesort")
    p = p.assign(nxt=p.groupby("session_id", dropna=False)["artist"].shift(-1),
                 has=p.groupby("session_id", dropna=False)["artist"].shift(-1, fill_value="<end>"))
    e = p[(p["has"] != "<end>") & p["artist"].notna() & p["nxt"].notna()
          & (p["artist"] != p["nxt"])]
    nodes = sorted(plays["artist"].dropna().unique())
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in e.groupby(["artist", "nxt"]).size().items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        nr = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(nr - r).sum() < 1e-14:
            r = nr
            break
        r = nr
    return dict(zip(nodes, r))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_pagerank_matches_power_iteration(spark, folder, request):
    source = request.getfixturevalue(folder)
    expected = _pagerank_brute_force(_plays(source))
    got = {r["artist"]: r["rank"] for r in graph.artist_transition_rank(spark, source).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, r in expected.items():
        assert abs(got[a] - r) < 1e-9, a


def _components_brute_force(source: str) -> dict[int, tuple[int, int]]:
    log = pd.read_parquet(os.path.join(source, "listen_events.parquet"))
    p = log[(log["page"] == "NextSong") & log["artist"].notna() & (log["user_id"] != "")]
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, a in zip(p["user_id"].astype(int), p["artist"]):
        ru, ra = find(("u", u)), find(("a", a))
        if ru != ra:
            parent[ru] = ra
    members: dict = {}
    for u in set(p["user_id"].astype(int)):
        members.setdefault(find(("u", u)), []).append(u)
    return {u: (min(m), len(m)) for m in members.values() for u in m}


@pytest.mark.parametrize("most", [0, 4])
def test_ranks_do_not_depend_on_how_they_reach_the_edges(spark, monkeypatch, most):
    monkeypatch.setattr(operators, "SHARED_NODES", most)
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 3.0), ("b", "c", 1.0)],
                                  "src string, dst string, w double")
    got = operators.pagerank(edges, spark.createDataFrame([(x,) for x in "abcd"], "node string"))
    # a, b, c and d solved by hand from the definition: c and d have no out-edges.
    links = np.array([[0, 0.75, 0.25, 0.25], [1, 0, 0.25, 0.25], [0, 0.25, 0.25, 0.25],
                      [0, 0, 0.25, 0.25]])
    expected = np.linalg.solve(np.eye(4) - 0.85 * links, np.full(4, 0.15 / 4))
    assert [r["rank"] for r in got.orderBy("node").collect()] == pytest.approx(list(expected))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_components_match_union_find(spark, folder, request):
    source = request.getfixturevalue(folder)
    got = {r[0]: (r[1], r[2]) for r in graph.listener_components(spark, source).collect()}
    assert got == _components_brute_force(source)
