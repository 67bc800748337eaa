"""Physical plans: pushdown and pruning at the scan, no Python in the star builds, no
single-partition exchange of fact rows."""

from __future__ import annotations

import re

from starmart.plans import flat, reports, star


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_builds_stay_in_the_jvm(spark, sf0001):
    for build in (star.build_songplays, star.build_users, star.build_songs,
                  star.build_artists, star.build_time):
        plan = _plan(build(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, build.__name__


def test_fact_rows_never_pass_through_one_partition(spark, sf0001):
    df = star.build_songplays(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The only single-partition step is the window over one count per partition.
    singles = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(singles) <= 1
    assert re.search(r"Window \[.*__part", plan)


def _scan_columns(df) -> list[set[str]]:
    text = df._jdf.queryExecution().toString()
    return [{c.split(":")[0] for c in schema.split(",")}
            for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text)]


def test_catalog_scan_reads_only_needed_columns(spark, sf0001):
    scans = _scan_columns(star.build_songs(spark, sf0001))
    assert scans == [{"song_id", "title", "artist_id", "year", "duration"}]


def test_play_filters_reach_the_scan(spark, sf0001):
    df = reports.top_songs(spark, sf0001)
    text = df._jdf.queryExecution().toString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("EqualTo(page,NextSong)" in p and "IsNotNull(ts)" in p for p in pushed), pushed


def test_time_dimension_reads_two_columns(spark, sf0001):
    assert _scan_columns(star.build_time(spark, sf0001)) == [{"page", "ts"}]


def test_plays_are_stored_without_a_shuffle(spark, sf0001, monkeypatch):
    plans, keep = [], star.stored
    monkeypatch.setattr(star, "stored", lambda df, label: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or keep(df, label))
    star.build_songplays(spark, sf0001)
    assert plans and not any("Exchange" in p for p in plans)


def test_flat_plays_look_songs_and_artists_up_by_pair(spark, monkeypatch):
    widths, keep = [], flat.with_columns_of
    monkeypatch.setattr(flat, "with_columns_of", lambda rows, *others: widths.append(
        len(rows.columns)) or keep(rows, *others))
    table = lambda columns, *values: spark.sql(
        f"SELECT * FROM VALUES {', '.join(values)} AS t({columns})")
    plays = table("songplay_id, start_time, user_id, level, song_id, artist_id",
                  "(0, 5, 1, 'free', 's', 'a')", "(1, 5, 1, 'paid', 's', NULL)",
                  "(2, 6, 2, 'free', NULL, 'a')", "(3, 7, NULL, NULL, NULL, NULL)")
    found = flat.flat_songplays(
        plays, table("user_id, first_name, last_name, gender, level", "(1, 'A', 'B', 'F', 'free')"),
        table("song_id, title, artist_id, year, duration", "('s', 'T', 'a', 1, 2)",
              "('s', 'U', 'a', 1, 2)"),
        table("artist_id, name, location, latitude, longitude", "('a', 'N', 'L', 3, 4)"),
        table("start_time, hour, day, week, month, year, weekday", "(5, 1, 1, 1, 1, 1, 1)"))
    rows = found.select("songplay_id", "first_name", "title", "artist_name", "hour").collect()
    assert sorted(map(tuple, rows)) == [
        (0, "A", "U", "N", 1), (1, None, "U", None, 1), (2, None, None, "N", None),
        (3, None, None, None, None)]
    assert sum(w >= len(plays.columns) for w in widths) == 2  # for time and user only
