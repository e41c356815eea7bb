"""Elo ratings as an ordered fold over each league's match log.

Each match reads and writes the ratings of both its teams, and the update is
not associative, so no window function or tree of partial results can give
the same numbers. The fold is the one place where Python runs over the match
log:

* Spark sorts each year of each league by ``(date nulls last, match_id)`` in a
  task of its own and packs its rows into a few compressed ones.
* The packed rows are hash-partitioned by ``league_id`` and put in order, which
  takes little memory even where one league has a large part of all matches.
* ``mapInArrow`` then streams the matches through a loop that
  keeps one ``team -> rating`` dict per league, resetting it when the league
  changes. Its memory grows with the number of teams in a league, never with the
  number of matches.

Leagues run in parallel across tasks. A single league is a chain of
dependent updates and runs on one core; its cost is a sorted scan of its
rows, about a microsecond per match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.columns import expected_score

INITIAL_RATING = 1500.0
K_FACTOR = 32.0
SCALE = 400.0

RATING_COLUMNS = ["home_elo_pre", "away_elo_pre", "home_elo_post", "away_elo_post"]

PACKED = "league_id long, _slice int, _part long, _rows binary"
# Matches that the rating loop gets at once.
BATCH_ROWS = 10_000
# Bytes of packed rows that Spark hands to Python at once; unpacked they are several times as large.
BATCH_BYTES = 4 << 20
# Slices before the first and after the last year.
FIRST, LAST = -(1 << 31), (1 << 31) - 1


def chronological(date: str = "date", match_id: str = "match_id") -> list:
    """Match order: date ascending with missing dates last, then match_id."""
    return [F.col(date).asc_nulls_last(), F.col(match_id).asc()]


def _values(batch: pa.RecordBatch, name: str) -> list:
    return batch[name].to_numpy(zero_copy_only=False).tolist()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of rows of one league and slice as one row of compressed data, numbered in the order read."""
    part = 0
    for batch in batches:
        if not len(batch):
            continue
        changes = np.zeros(len(batch) - 1, bool)
        for name in ("league_id", "_slice"):
            for values in (batch[name].fill_null(0), batch[name].is_null()):
                values = values.to_numpy(zero_copy_only=False)
                changes |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        rows, packed = batch.drop_columns(["_slice"]), []
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(rows.slice(start, end - start))
            packed.append(sink.getvalue().to_pybytes())
        first = batch.select(["league_id", "_slice"]).take(pa.array(starts))
        numbers = pa.array(range(part, part + len(starts)), pa.int64())
        part += len(starts)
        yield pa.RecordBatch.from_arrays([*first.columns, numbers, pa.array(packed, pa.binary())], ["league_id", "_slice", "_part", "_rows"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that :func:`_pack` packed, about ``BATCH_ROWS`` at once."""
    held, size = [], 0
    for rows in (rows for batch in batches for rows in batch["_rows"]):
        held += pa.ipc.open_stream(rows.as_buffer())
        size += len(held[-1])
        if size >= BATCH_ROWS:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _league_by_league(
    rows: DataFrame, years: Column, order: list, run: Callable, schema: T.StructType, num_partitions: int | None = None
) -> DataFrame:
    """``run`` over the rows of each league in ``order``, leagues side by side.

    One task must read a whole league, however large. So that it needn't sort
    all those rows, ``years`` cuts a league into slices that follow each other
    in ``order``; they are sorted by tasks of their own, and that task only puts
    packed slices in order.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    count = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.withColumn("_slice", years).repartition(count, "league_id", "_slice")
    packed = sliced.sortWithinPartitions("league_id", "_slice", *order).mapInArrow(_pack, PACKED)
    ordered = packed.repartition(count, "league_id").sortWithinPartitions("league_id", "_slice", "_part")
    return ordered.mapInArrow(lambda batches: run(_unpack(batches)), schema)


def _fold(initial: float, k: float, scale: float, answers: list[str] | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratings: dict = {}
        league = None
        turn = 0
        for batch in batches:
            names = batch.schema.names
            nothing = [None] * len(batch)
            # 1 for a home win, 0 for an away win; equal goals, or a goal missing, count as a draw.
            hg, ag = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("home_goals", "away_goals"))
            results = np.where(hg > ag, 1.0, np.where(hg < ag, 0.0, 0.5)).tolist()
            seeds = batch["_seed"].to_pylist() if "_seed" in names else nothing
            asked = batch["_asked"].to_pylist() if "_asked" in names else nothing
            rated = []
            for own, h, a, sh, seed, question in zip(
                _values(batch, "league_id"), _values(batch, "home_team"), _values(batch, "away_team"), results, seeds, asked
            ):
                if own != league:
                    league = own
                    ratings = {}
                if seed is not None:
                    # A starting rating, sorted ahead of the league's matches.
                    ratings[h] = seed
                    rated += (seed, seed, seed, seed)
                    continue
                if question:
                    # A question, not a match: both ratings as they stand, none for an unknown team.
                    rated += (ratings.get(h, np.nan), ratings.get(a, np.nan), np.nan, np.nan)
                    continue
                rh = ratings.get(h, initial)
                ra = ratings.get(a, initial)
                eh = 1.0 / (1.0 + 10.0 ** ((ra - rh) / scale))
                ea = 1.0 / (1.0 + 10.0 ** ((rh - ra) / scale))
                nh = rh + k * (sh - eh)
                na = ra + k * ((1.0 - sh) - ea)
                if h == a:
                    # One team on both sides gains both sides' changes.
                    ratings[h] = rh + (nh - rh) + (na - ra)
                else:
                    ratings[h] = nh
                    ratings[a] = na
                rated += (rh, ra, nh, na)
            # Every other column goes back as it came, without becoming Python objects.
            columns = dict(zip(names, batch.columns))
            columns |= zip(RATING_COLUMNS, np.array(rated, float).reshape(-1, len(RATING_COLUMNS)).T.copy())
            columns["turn"] = np.arange(turn, turn + len(batch))
            turn += len(batch)
            out = pa.RecordBatch.from_pydict(columns)
            if "_seed" in names:
                out = out.filter(batch["_seed"].is_null()).drop_columns(["_seed"])
            if "_asked" in names:
                out = out.filter(batch["_asked"]).select(answers)
            yield out

    return run


def elo_pre_match(
    matches: DataFrame,
    initial: float = INITIAL_RATING,
    k: float = K_FACTOR,
    scale: float = SCALE,
    num_partitions: int | None = None,
    starting: DataFrame | None = None,
) -> DataFrame:
    """Add both sides' ratings before and after every match.

    Every team starts at ``initial``; before a match both ratings are
    recorded, then each side gains ``k * (s - E)`` computed from the
    pre-match ratings, with ``s`` 1 for more goals, 0 for fewer and 0.5
    otherwise (missing goals count as a draw). Team names match exactly and a
    null name is one team; a team on both sides of a match gains both sides'
    changes, so the ratings of a league always sum to the initial rating
    times the teams seen. Ratings are kept per ``league_id``; the order is
    date (nulls last), then ``match_id``. ``*_elo_post`` is each side's
    pre-match rating plus its own change. ``turn`` grows with that order
    within a league.

    Needs ``league_id, match_id, date, home_team, away_team, home_goals,
    away_goals``; every other column passes through. Select only the columns
    you need before calling: all of them cross into Python.

    ``starting`` (``league_id, team, elo``) continues a fold: those teams
    start from the given ratings instead of ``initial``. The starting rows
    travel with the matches through the same shuffle and sort, ahead of
    their league's matches, so no state passes through the driver.
    """
    out_schema = T.StructType(
        matches.schema.fields
        + [T.StructField(c, T.DoubleType(), False) for c in RATING_COLUMNS]
        + [T.StructField("turn", T.LongType(), False)]
    )
    rows, years = matches, F.coalesce(F.year("date"), F.lit(LAST))
    if starting is not None:
        seeds = starting.select(
            *[
                F.col("league_id") if f.name == "league_id"
                else F.col("team").alias("home_team") if f.name == "home_team"
                else F.lit(None).cast(f.dataType).alias(f.name)
                for f in matches.schema.fields
            ],
            F.col("elo").cast("double").alias("_seed"),
        )
        rows = matches.withColumn("_seed", F.lit(None).cast("double")).unionByName(seeds)
        years = F.when(F.col("_seed").isNotNull(), FIRST).otherwise(years)
    return _league_by_league(rows, years, chronological(), _fold(initial, k, scale), out_schema, num_partitions)


def ratings_at(
    matches: DataFrame,
    moments: DataFrame,
    initial: float = INITIAL_RATING,
    k: float = K_FACTOR,
    scale: float = SCALE,
) -> DataFrame:
    """Both sides' ratings at the moment of each pairing, from the matches dated before it.

    ``moments`` has ``league_id, date, home_team, away_team`` and any other
    columns, all of which are returned with ``home_elo`` and ``away_elo``; a
    rating is null for a team without an earlier match. The pairings enter the
    fold of their league's matches as questions that change nothing, so every
    league is read once, however many pairings it has. Undated matches never
    count.
    """
    names = ["league_id", "match_id", "date", "home_team", "away_team", "home_goals", "away_goals"]
    leagues = moments.select("league_id").distinct()
    played = matches.select(*names).filter(F.col("date").isNotNull()).join(leagues, "league_id", "left_semi")
    asked = moments.withColumn("_asked", F.lit(True))
    rows = played.withColumn("_asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    answers = T.StructType(moments.schema.fields + [T.StructField(c, T.DoubleType()) for c in RATING_COLUMNS[:2]])
    # At one moment questions come first, so a match of that very moment doesn't answer them.
    order = ["date", F.col("_asked").desc(), "match_id"]
    years = F.coalesce(F.year("date"), F.lit(FIRST))
    found = _league_by_league(rows, years, order, _fold(initial, k, scale, answers.fieldNames()), answers)
    elo = {c.replace("_pre", ""): F.nanvl(F.col(c), F.lit(None).cast("double")) for c in RATING_COLUMNS[:2]}
    return found.withColumns(elo).drop(*RATING_COLUMNS[:2])


def rating_backtest(matches: DataFrame, ties: DataFrame, initial: float = INITIAL_RATING, scale: float = SCALE) -> DataFrame:
    """Per league, how well the ratings before each decided tie foretold its winner.

    ``ties`` has one row per tie; only those won by one of their sides count.
    A team without an earlier match has the ``initial`` rating, and the tie is
    counted in ``unrated``. ``hit_rate`` is the share won by the higher-rated
    side, equal ratings counting half; ``brier`` and ``log_loss`` score the
    home side's expected result.
    """
    decided = ties.filter((F.col("winner") == F.col("home_team")) | (F.col("winner") == F.col("away_team"))).select(
        "league_id", F.col("recorded_at").alias("date"), "home_team", "away_team", "winner"
    )
    rated = ratings_at(matches, decided, initial=initial, scale=scale)
    home, away = (F.coalesce(side, F.lit(initial)) for side in ("home_elo", "away_elo"))
    won = F.when(F.col("winner") == F.col("home_team"), 1.0).otherwise(0.0)
    chance = expected_score(home, away, scale)
    hit = F.when(home == away, 0.5).otherwise(F.when((home > away) == (won == 1), 1.0).otherwise(0.0))
    return rated.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("ties"),
        F.count_if(F.col("home_elo").isNull() | F.col("away_elo").isNull()).alias("unrated"),
        F.avg(hit).alias("hit_rate"),
        F.avg(F.pow(chance - won, 2)).alias("brier"),
        F.avg(-F.ln(F.when(won == 1, chance).otherwise(expected_score(away, home, scale)))).alias("log_loss"),
    )


def rating_trajectories(rated: DataFrame) -> DataFrame:
    """One row per match and side with the rating before and after it."""
    sides = F.array(
        F.struct(
            F.lit("home").alias("side"),
            F.col("home_team").alias("team"),
            F.col("home_elo_pre").alias("elo_pre"),
            F.col("home_elo_post").alias("elo_post"),
        ),
        F.struct(
            F.lit("away").alias("side"),
            F.col("away_team").alias("team"),
            F.col("away_elo_pre").alias("elo_pre"),
            F.col("away_elo_post").alias("elo_post"),
        ),
    )
    return rated.select("league_id", "match_id", "date", F.inline(sides))


def elo_final(rated: DataFrame) -> DataFrame:
    """Each team's rating after its last match, and its number of matches.

    Reads the fold's output once: both sides become rows, then a partial and
    final aggregate per ``(league_id, team)`` keeps the rating of the latest
    appearance. Its order is one number, so that Spark can hash the teams and
    needn't sort all appearances of a league in one task. A team on both sides of one match counts it once, with the
    rating it holds after both sides' changes.
    """
    appearances = _appearances_for_final(rated)
    return appearances.groupBy("league_id", "team").agg(
        F.max_by("elo_post", "turn").alias("elo"),
        F.count_if(F.col("_counts")).alias("matches"),
    )


def _appearances_for_final(rated: DataFrame) -> DataFrame:
    same = F.col("home_team").eqNullSafe(F.col("away_team"))
    both = F.col("home_elo_post") + (F.col("away_elo_post") - F.col("away_elo_pre"))
    sides = F.array(
        F.struct(
            F.col("home_team").alias("team"),
            F.when(same, both).otherwise(F.col("home_elo_post")).alias("elo_post"),
            F.lit(True).alias("_counts"),
        ),
        F.struct(
            F.col("away_team").alias("team"),
            F.col("away_elo_post").alias("elo_post"),
            (~same).alias("_counts"),
        ),
    )
    # A team on both sides appears once, with its rating after both changes.
    return rated.select("league_id", "turn", F.inline(sides)).filter(F.col("_counts"))


def rating_conservation(final: DataFrame, initial: float = INITIAL_RATING) -> DataFrame:
    """Per league: teams seen, the sum of their ratings, what it should be, and the gap.

    Every match moves its two sides by opposite amounts, so a league's
    ratings always sum to ``initial`` times its teams; a gap beyond rounding
    means the log or the fold is wrong.
    """
    return final.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum("elo").alias("total"),
    ).select(
        "league_id",
        "teams",
        "total",
        (F.lit(initial) * F.col("teams")).alias("expected"),
        (F.col("total") - F.lit(initial) * F.col("teams")).alias("gap"),
    )
