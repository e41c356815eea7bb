"""Exact chances in a knockout bracket whose ratings stay fixed, and how well they foretold its champion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import expected_score
from pitchside.operators.knockout import FINAL_ROUND
from pitchside.operators.ratings import INITIAL_RATING, SCALE, ratings_at

FIRST_TIES = 2 ** (FINAL_ROUND - 1)


def with_title_odds(brackets: DataFrame, elo: str = "elo", name: str = "odds", scale: float = SCALE) -> DataFrame:
    """Add each slot's chance of winning every round, from the array of ratings by slot.

    Slots ``2i`` and ``2i+1`` meet first, then the winners of neighbouring
    pairs. A club wins a round if it is still in and beats whoever comes out of
    the block of slots beside its own.
    """

    def won(size: int) -> Column:
        known = F.arrays_zip(F.col(name).alias("chance"), F.col(elo).alias("elo"))

        def survive(own: Column, slot: Column) -> Column:
            block = F.floor(slot / size)
            others = F.slice(known, ((block + 1 - 2 * (block % 2)) * size + 1).cast("int"), size)
            beaten = F.aggregate(
                others, F.lit(0.0), lambda total, x: total + x["chance"] * expected_score(F.get(elo, slot), x["elo"], scale)
            )
            return own * beaten

        return F.transform(name, survive)

    brackets = brackets.withColumn(name, F.transform(elo, lambda _: F.lit(1.0)))
    for past in range(FINAL_ROUND):
        brackets = brackets.withColumn(name, won(2**past))
    return brackets


def title_odds_backtest(matches: DataFrame, ties: DataFrame, initial: float = INITIAL_RATING, scale: float = SCALE) -> DataFrame:
    """Per league, how well title odds from before each recorded bracket foretold its champion.

    ``ties`` has one row per tie. A bracket counts if its first round names 16
    different clubs and one of them won its final. Ratings are those of the
    moment its first tie was recorded; a club without an earlier match has the
    ``initial`` one. Returns the number of ``brackets``, the mean odds of the
    actual champion, their log loss, and the Brier score summed over clubs.
    """
    first = (F.col("round") == 1) & F.col("pair").between(0, FIRST_TIES - 1)
    final = (F.col("round") == FINAL_ROUND) & (F.col("pair") == 0)
    brackets = ties.groupBy("league_id", "bracket_id").agg(
        F.min(F.when(F.col("round") == 1, F.col("recorded_at"))).alias("date"),
        F.max(F.when(final, F.col("winner"))).alias("champion"),
        F.collect_list(F.when(first, F.struct("pair", "home_team", "away_team"))).alias("pairs"),
    )
    clubs = F.array_distinct(F.flatten(F.transform("pairs", lambda x: F.array(x["home_team"], x["away_team"]))))
    counted = brackets.where(
        (F.size("pairs") == FIRST_TIES) & (F.size(F.array_compact(clubs)) == 2 * FIRST_TIES) & F.array_contains(clubs, F.col("champion"))
    )
    rated = ratings_at(matches, counted.select("league_id", "bracket_id", "date", "champion", F.inline("pairs")), initial=initial, scale=scale)
    slots = rated.groupBy("league_id", "bracket_id", "champion").agg(
        F.sort_array(F.collect_list(F.struct("pair", "home_team", "away_team", "home_elo", "away_elo"))).alias("pairs")
    )
    elo = F.flatten(F.transform("pairs", lambda x: F.array(*(F.coalesce(x[c], F.lit(initial)) for c in ("home_elo", "away_elo")))))
    teams = F.flatten(F.transform("pairs", lambda x: F.array(x["home_team"], x["away_team"])))
    odds = with_title_odds(slots.select("league_id", "champion", elo.alias("elo"), teams.alias("teams")), scale=scale)
    chance = F.element_at("odds", F.array_position("teams", F.col("champion")).cast("int"))
    squares = F.aggregate("odds", F.lit(0.0), lambda total, x: total + x * x)
    return (
        odds.select("league_id", chance.alias("p"), squares.alias("squares"))
        .groupBy("league_id")
        .agg(
            F.count(F.lit(1)).alias("brackets"),
            F.avg("p").alias("champion_p"),
            F.avg(-F.ln("p")).alias("log_loss"),
            F.avg(F.col("squares") - 2 * F.col("p") + 1).alias("brier"),
        )
    )
