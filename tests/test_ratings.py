"""Rating and feature properties that hold whatever the data."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.operators import features as feat
from pitchside.operators import ratings
from pitchside.plans import matches
from pitchside.sources.tables import read_match_log


def test_ratings_are_conserved_in_every_league(spark, odd_dir):
    final = matches.elo_final(spark, odd_dir)
    per_league = final.groupBy("league_id").agg(F.sum("elo").alias("total"), F.count(F.lit(1)).alias("teams"))
    for row in per_league.collect():
        assert math.isclose(row.total, 1500.0 * row.teams, rel_tol=1e-12), row


def test_final_ratings_dont_sort_every_appearance(spark, tiny_dir):
    assert "SortAggregate" not in matches.elo_final(spark, tiny_dir)._jdf.queryExecution().toString()


def test_every_match_keeps_the_sum_after_it(spark, tiny_dir):
    log = read_match_log(spark, tiny_dir)
    rated = ratings.elo_pre_match(log.select("league_id", "match_id", "date", "home_team", "away_team", "home_goals", "away_goals"))
    gain = rated.select(
        ((F.col("home_elo_post") - F.col("home_elo_pre")) + (F.col("away_elo_post") - F.col("away_elo_pre"))).alias("g")
    )
    assert gain.agg(F.max(F.abs("g"))).first()[0] < 1e-9


def test_other_columns_pass_the_ratings_unchanged(spark):
    # Large numbers beside a missing one, which a float can't hold.
    rows = [(7, i, None, "A", "B", 1, 0, n) for i, n in enumerate([2**53 + 1, None])]
    schema = "league_id long, match_id long, date timestamp_ntz, home_team string, away_team string, home_goals int, away_goals int, fixture_id long"
    rated = ratings.elo_pre_match(spark.createDataFrame(rows, schema)).orderBy("match_id").collect()
    assert [r.fixture_id for r in rated] == [2**53 + 1, None]
    assert (rated[0].home_elo_pre, rated[0].home_elo_post, rated[1].home_elo_pre) == (1500, 1516, 1516)


def test_changing_a_match_leaves_earlier_features_alone(spark, tiny_dir):
    log = read_match_log(spark, tiny_dir)
    last = log.filter(F.col("date").isNotNull()).orderBy(F.col("date").desc(), F.col("match_id").desc()).first()
    changed = log.withColumn(
        "home_goals", F.when(F.col("match_id") == last.match_id, F.lit(9)).otherwise(F.col("home_goals"))
    ).withColumn("result", F.when(F.col("match_id") == last.match_id, F.lit("H")).otherwise(F.col("result")))
    before = feat.feature_table(log).filter((F.col("date") < last.date) & (F.col("league_id") == last.league_id))
    after = feat.feature_table(changed).filter((F.col("date") < last.date) & (F.col("league_id") == last.league_id))
    assert before.count() > 0
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_results_do_not_depend_on_partition_count(spark, tiny_dir):
    a = feat.feature_table(read_match_log(spark, tiny_dir)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = feat.feature_table(read_match_log(spark, tiny_dir).repartition(7)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)


def test_brute_force_fold_matches(spark, odd_dir):
    rows = read_match_log(spark, odd_dir).select(
        "league_id", "match_id", "date", "home_team", "away_team", "home_goals", "away_goals"
    ).collect()
    rows.sort(key=lambda r: (r.league_id, r.date is None, r.date or 0, r.match_id))
    expected = {}
    state: dict = {}
    for r in rows:
        book = state.setdefault(r.league_id, {})
        h, a = book.get(r.home_team, 1500.0), book.get(r.away_team, 1500.0)
        s = 0.5
        if r.home_goals is not None and r.away_goals is not None:
            s = 1.0 if r.home_goals > r.away_goals else 0.0 if r.home_goals < r.away_goals else 0.5
        eh = 1 / (1 + 10 ** ((a - h) / 400))
        ea = 1 / (1 + 10 ** ((h - a) / 400))
        dh, da = 32 * (s - eh), 32 * ((1 - s) - ea)
        if r.home_team == r.away_team:
            book[r.home_team] = h + dh + da
        else:
            book[r.home_team] = h + dh
            book[r.away_team] = a + da
        expected[r.match_id] = (h, a)
    got = matches.rating_trajectories(spark, odd_dir).collect()
    for r in got:
        want = expected[r.match_id][0 if r.side == "home" else 1]
        assert math.isclose(r.elo_pre, want, rel_tol=1e-12, abs_tol=1e-9)
    assert len(got) == 2 * len(rows)
    assert schemas.FEATURE_INPUTS[0] == "home_elo_pre"


def test_packed_rows_come_back_in_order():
    # Made-up rows of an unnamed league, then of league 7 in two years.
    leagues, years = [None, None, 0, 7, 7, 7], [2020, 2020, 2020, 2020, 2021, 2021]
    rows = pa.record_batch({"league_id": pa.array(leagues, pa.int64()), "match_id": list(range(6)), "_slice": pa.array(years, pa.int32())})
    packed = list(ratings._pack(iter([rows, rows.slice(4)])))
    found = [r for batch in packed for r in batch.select(["league_id", "_slice", "_part"]).to_pylist()]
    assert [tuple(r.values()) for r in found] == [(None, 2020, 0), (0, 2020, 1), (7, 2020, 2), (7, 2021, 3), (7, 2021, 4)]
    back = pa.Table.from_batches(ratings._unpack(iter(packed)))
    assert back.column_names == ["league_id", "match_id"] and back["match_id"].to_pylist() == [0, 1, 2, 3, 4, 5, 4, 5]


def test_a_league_is_sorted_by_several_tasks(spark):
    # Each made-up year of the one league is sorted apart from the others.
    log = spark.range(400).selectExpr(
        "1L league_id", "id match_id", "make_timestamp_ntz(2000 + id % 40, 1, 1, 0, 0, 0) date",
        "'Xa' home_team", "'Yb' away_team", "1 home_goals", "0 away_goals",
    )
    rated = ratings.elo_pre_match(log)
    plan = rated._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [league_id" in plan and "_slice" in plan
    rows = rated.orderBy("turn").collect()
    assert [r.match_id for r in rows] == sorted(range(400), key=lambda i: (i % 40, i))
    assert all(a.home_elo_post == b.home_elo_pre for a, b in zip(rows, rows[1:]))


def test_the_quality_report_builds_the_features_once(spark, tiny_dir):
    assert "MapInArrow" not in matches.feature_quality_report(spark, tiny_dir)._jdf.queryExecution().toString()
