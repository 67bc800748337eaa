"""Catalog-matching and profiling jobs against reference SQL or a brute-force computation."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from starmart.functions.text import normalize_text
from starmart.plans import quality, reference_sql
from tests.conftest import assert_same_rows, duck, norm_rows, same_rows

WITH_SQL = [
    "match_plays_to_catalog", "unmatched_plays", "ambiguous_catalog_matches",
    "normalized_title_matches", "songs_never_played", "artists_never_played",
    "play_length_mismatch", "profile_staging_columns",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_quality_matches_reference(spark, name, folder, request):
    source = request.getfixturevalue(folder)
    df = getattr(quality, name)(spark, source)
    assert_same_rows(df, duck(source), reference_sql(name))


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _fuzzy_brute_force(source: str) -> list[tuple]:
    log = pd.read_parquet(os.path.join(source, "listen_events.parquet"))
    cat = pd.read_parquet(os.path.join(source, "song_catalog.parquet"))
    ev = log.drop(columns=["source_file"]).drop_duplicates()
    plays = ev[(ev["page"] == "NextSong") & ev["artist"].notna() & ev["song"].notna()]
    counts = plays.groupby(["artist", "song"]).size()
    exact = set(zip(cat["artist_name"], cat["title"]))
    norm_pairs = {(normalize_text(a), normalize_text(t)) for a, t in exact}
    titles_by_artist: dict[str, set[tuple[str, str]]] = {}
    for a, t in exact:
        titles_by_artist.setdefault(normalize_text(a), set()).add((t, normalize_text(t)))
    out = []
    for (artist, song), n in counts.items():
        if (artist, song) in exact:
            continue
        na, ns = normalize_text(artist), normalize_text(song)
        if (na, ns) in norm_pairs:
            continue
        for title, nt in titles_by_artist.get(na, ()):
            d = _levenshtein(ns, nt)
            if 1 <= d <= 3:
                out.append((artist, song, title, d, int(n)))
    return norm_rows(out)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_fuzzy_matches_brute_force(spark, folder, request):
    source = request.getfixturevalue(folder)
    got = norm_rows(quality.fuzzy_title_matches(spark, source).collect())
    expected = _fuzzy_brute_force(source)
    assert same_rows(got, expected), (len(got), len(expected))
    assert len(expected) > 0


def test_normalize_text_folds_case_blanks_and_form():
    composed = "Résumé"
    decomposed = "Résumé "
    assert normalize_text(composed) == normalize_text(decomposed) == "résumé"
    assert normalize_text(None) is None


def test_segment_blocking_finds_every_close_title(spark):
    import random

    from starmart import schemas
    rng = random.Random(11)
    # Made-up titles over a tiny alphabet, so that many pairs are within a few edits.
    titles = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
                     for _ in range(60)})
    songs = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
                    for _ in range(60)} - set(titles))
    cat_rows = [("f", 1, "AR1", None, None, "", "Band", f"SO{i}", t, 100.0, 2000)
                for i, t in enumerate(titles)]
    catalog = spark.createDataFrame(cat_rows, schemas.struct([
        ("source_file", "string"), ("num_songs", "int"), ("artist_id", "string"),
        ("artist_latitude", "string"), ("artist_longitude", "string"),
        ("artist_location", "string"), ("artist_name", "string"), ("song_id", "string"),
        ("title", "string"), ("duration", "double"), ("year", "int")]))
    log_rows = [("f", "Band", "Logged In", "A", "F", 0, "B", 100.0, "free", "L", "PUT",
                 "NextSong", 1.0, 1, s, 200, 1000 + i, "ua", "1") for i, s in enumerate(songs)]
    log = spark.createDataFrame(log_rows, schemas.LISTEN_EVENTS)
    got = {(r["song"], r["title"], r["distance"])
           for r in quality.fuzzy_title_matches_rows(log, catalog).collect()}
    expected = {(s, t, d) for s in songs for t in titles
                if 1 <= (d := _levenshtein(s, t)) <= 3}
    assert got == expected and len(expected) > 100


def test_a_title_is_looked_up_in_few_places(spark):
    songs = spark.createDataFrame([("abcdefghijklmnopqrst",)], "n_song string")
    assert quality._song_probes(songs, 4, 3).count() <= 44
