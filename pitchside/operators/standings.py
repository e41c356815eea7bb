"""Real matches behind the stored log, and the league tables they make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside import schemas


def deduplicate_matches(log: DataFrame) -> DataFrame:
    """One row per real match, with ``copies``, the number of stored rows it stands for.

    Rows are the same match if league, season, date and both names, without
    outer spaces, are equal. The row that stays has both goals if any has,
    then the latest storage time, then the largest id. Rows without a date or
    a name can't be told apart, so all of them stay.
    """
    named = log.withColumns({c: F.trim(c) for c in ("home_team", "away_team")})
    key = ["league_id", "season", "date", "home_team", "away_team"]
    unclear = F.col("date").isNull() | F.col("home_team").isNull() | F.col("away_team").isNull()
    order = F.struct(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull(), "extracted_at", "match_id")
    kept = named.groupBy(*key, F.when(unclear, F.col("match_id")).alias("_alone")).agg(
        F.max_by(F.struct(*schemas.MATCH_COLUMNS), order).alias("m"), F.count(F.lit(1)).alias("copies")
    )
    return kept.select("m.*", "copies")


def season_standings(matches: DataFrame) -> DataFrame:
    """The table of each league and season from its real matches with both names and both goals.

    A win gives three points and a draw one. Ranks follow points, goal
    difference, goals scored and the name.
    """
    played = matches.dropna(subset=["home_team", "away_team", "home_goals", "away_goals"])

    def side(team: str, own: str, other: str) -> F.Column:
        return F.struct(F.col(team).alias("team"), F.col(own).alias("own"), F.col(other).alias("other"))

    sides = F.array(side("home_team", "home_goals", "away_goals"), side("away_team", "away_goals", "home_goals"))
    totals = played.select("league_id", "season", F.inline(sides)).groupBy("league_id", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("own") > F.col("other")).alias("won"),
        F.count_if(F.col("own") == F.col("other")).alias("drawn"),
        F.count_if(F.col("own") < F.col("other")).alias("lost"),
        F.sum("own").alias("scored"),
        F.sum("other").alias("conceded"),
    )
    table = totals.withColumn("points", 3 * F.col("won") + F.col("drawn"))
    best = [F.desc("points"), (F.col("scored") - F.col("conceded")).desc(), F.desc("scored"), F.asc("team")]
    return table.withColumn("rank", F.row_number().over(Window.partitionBy("league_id", "season").orderBy(*best)))
