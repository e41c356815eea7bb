"""Previews of fixtures: earlier meetings of both teams and each side's latest results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATEST = 5


def _letter(own: str, other: str) -> Column:
    return F.when(F.col(own) > F.col(other), "W").when(F.col(own) == F.col(other), "D").otherwise("L")


def _before(*key: str) -> Window:
    """All rows of a key up to each row; a fixture comes before the matches of its own moment, an undated one last."""
    order = [F.col("date").asc_nulls_last(), F.col("fixture_id").isNull(), F.col("match_id")]
    return Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def latest_results(history: DataFrame, fixtures: DataFrame, latest: int = LATEST) -> DataFrame:
    """``fixture_id, side, results``: each side's ``latest`` results before the fixture, newest first, as W, D and L.

    Every match carries the results up to itself, taken over ``latest`` rows,
    and a fixture reads those of the last match before it.
    """
    home = F.struct(F.col("home_team").alias("team"), _letter("home_goals", "away_goals").alias("letter"))
    away = F.struct(F.col("away_team").alias("team"), _letter("away_goals", "home_goals").alias("letter"))
    # A team on both sides of a match played it once.
    sides = F.when(F.col("home_team") == F.col("away_team"), F.array(home)).otherwise(F.array(home, away))
    played = history.select("league_id", "date", "match_id", F.inline(sides))
    recent = Window.partitionBy("league_id", "team").orderBy("date", "match_id").rowsBetween(1 - latest, 0)
    played = played.withColumn("results", F.reverse(F.array_join(F.collect_list("letter").over(recent), "")))
    teams = F.array(
        *(F.struct(F.lit(side).alias("side"), F.col(f"{side}_team").alias("team")) for side in ("home", "away"))
    )
    asked = fixtures.select("fixture_id", "league_id", "date", F.inline(teams))
    rows = played.drop("letter").unionByName(asked, allowMissingColumns=True)
    known = rows.withColumn("results", F.last("results", ignorenulls=True).over(_before("league_id", "team")))
    return known.filter(F.col("fixture_id").isNotNull()).select("fixture_id", "side", "results")


def earlier_meetings(history: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per fixture the matches between its two teams before it, at either venue: wins of each side, draws, latest date."""
    first, second = F.least("home_team", "away_team").alias("first"), F.greatest("home_team", "away_team").alias("second")
    names = ["league_id", "date", first, second]
    winner = F.when(F.col("home_goals") > F.col("away_goals"), F.col("home_team")).when(
        F.col("home_goals") < F.col("away_goals"), F.col("away_team")
    )
    played = history.select(*names, "match_id", winner.alias("winner"))
    asked = fixtures.select(*names, "fixture_id", "home_team", "away_team")
    before = _before("league_id", "first", "second")
    match = F.col("match_id").isNotNull()

    def so_far(condition: Column) -> Column:
        return F.count_if(match & condition).over(before)

    known = played.unionByName(asked, allowMissingColumns=True).select(
        "fixture_id", "home_team", "away_team", "first",
        so_far(F.lit(True)).alias("meetings"),
        so_far(F.col("winner") == F.col("first")).alias("first_wins"),
        so_far(F.col("winner").isNull()).alias("draws"),
        F.max(F.when(match, F.col("date"))).over(before).alias("last_meeting"),
    )
    second_wins = F.col("meetings") - F.col("draws") - F.col("first_wins")
    hosts_first = F.col("home_team") == F.col("first")
    return known.filter(F.col("fixture_id").isNotNull()).select(
        "fixture_id", "meetings",
        F.when(hosts_first, F.col("first_wins")).otherwise(second_wins).alias("home_wins"),
        "draws",
        F.when(hosts_first, second_wins).otherwise(F.col("first_wins")).alias("away_wins"),
        "last_meeting",
    )


def fixture_previews(matches: DataFrame, fixtures: DataFrame, latest: int = LATEST) -> DataFrame:
    """Each fixture with the earlier meetings of its teams and the ``latest`` results of both sides.

    ``matches`` has one row per real match; those without a date, a name or a
    goal tell nothing. ``fixtures`` has ``fixture_id, league_id, date,
    home_team, away_team``, one row per id. Only matches of the same league
    dated before the fixture count, all of them if it has no date. Fixtures are
    placed among the matches of each team and of each pair of teams, so no
    fixture is joined with a team's history.
    """
    history = matches.dropna(subset=["date", "home_team", "away_team", "home_goals", "away_goals"])
    results = latest_results(history, fixtures, latest).groupBy("fixture_id").agg(
        *(
            F.coalesce(F.max(F.when(F.col("side") == side, F.col("results"))), F.lit("")).alias(f"{side}_last{latest}")
            for side in ("home", "away")
        )
    )
    return fixtures.join(earlier_meetings(history, fixtures), "fixture_id").join(results, "fixture_id")
