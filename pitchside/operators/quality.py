"""Data-quality profiles of the match log and the feature table.

Each profile is one aggregate pass (partial aggregates on the map side, a
small final aggregate after the shuffle). Wide-to-long reshaping happens on
the aggregated row, never on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas

# Rows that one task compares whole at most, on average, when it looks for repeated ones.
ROWS_PER_TASK = 250_000


def _stack(pairs: list[tuple[str | None, object]], value_names: list[str]) -> str:
    """SQL ``stack`` that reshapes one aggregated row into one row per name.

    A name of ``None`` gives a row whose ``column`` is null (a total line).
    """
    items = []
    for name, exprs in pairs:
        items.append("cast(null as string)" if name is None else f"'{name}'")
        items.extend(exprs if isinstance(exprs, list) else [exprs])
    return f"stack({len(pairs)}, {', '.join(items)}) as (column, {', '.join(value_names)})"


def label_distribution(features: DataFrame) -> DataFrame:
    """Count and percentage of each outcome class."""
    counts = features.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over at most three aggregated rows.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col("target").cast("int").alias("target"),
        "n",
        (F.lit(100.0) * F.col("n") / total).alias("pct"),
    )


def season_counts(matches: DataFrame) -> DataFrame:
    """Rows per season and a total row with a null season, in one pass."""
    return (
        matches.rollup("season")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping("season").alias("_g"))
        .select("season", "n")
    )


def numeric_profile(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Minimum, maximum and mean of each numeric feature, one row per column."""
    columns = columns or schemas.FEATURE_INPUTS
    aggs = []
    for c in columns:
        aggs += [
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
            F.avg(c).cast("double").alias(f"{c}__mean"),
        ]
    wide = features.agg(*aggs)
    pairs = [(c, [f"`{c}__min`", f"`{c}__max`", f"`{c}__mean`"]) for c in columns]
    return wide.selectExpr(_stack(pairs, ["minimum", "maximum", "mean"]))


def dataset_summary(matches: DataFrame) -> DataFrame:
    """Rows, distinct seasons, distinct teams and date range per league."""
    exploded = matches.select(
        "league_id",
        "season",
        "date",
        F.posexplode(F.array("home_team", "away_team")).alias("pos", "team"),
    )
    return exploded.groupBy("league_id").agg(
        F.count_if(F.col("pos") == 0).alias("rows"),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("team").alias("teams"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _is_missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_cells(df: DataFrame) -> DataFrame:
    """Missing cells per column (null, or NaN for doubles), plus a total row."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(_is_missing(f)).alias(f.name) for f in fields])
    total = " + ".join(f"`{f.name}`" for f in fields)
    pairs = [(f.name, f"`{f.name}`") for f in fields] + [(None, total)]
    return wide.selectExpr(_stack(pairs, ["missing"]))


def duplicate_rows(df: DataFrame, ignore: list[str], by: str = "league_id") -> DataFrame:
    """Rows and rows repeating an earlier row, per ``by``.

    Two rows are equal when every column but ``ignore`` is equal; Spark's
    grouping treats nulls as equal and NaN as equal to NaN.
    """
    keys = [c for c in df.columns if c not in ignore]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy(by).agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("duplicates")
    )


def approx_distinct_teams(matches: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct team names per league from mergeable HLL sketches.

    Sketches with ``2^lg_config_k`` buckets have a relative standard error of
    about ``1.04 / sqrt(2^lg_config_k)`` (0.8% at the default), so 5% is
    more than six standard errors. Small sets are kept as exact coupon lists
    inside the sketch, so leagues with few names come out exact. Partial
    sketches merge on the map side; only one small sketch per league crosses
    the shuffle. Null names don't count; a league of null names only has 0.
    """
    teams = matches.select(
        "league_id", F.explode(F.array("home_team", "away_team")).alias("team")
    )
    return teams.groupBy("league_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("team", lg_config_k)).alias("teams")
    )


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail with a clear message if any of ``columns`` is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def feature_quality_report(features: DataFrame) -> DataFrame:
    """Per-league check of a built feature table before it is used.

    Size, seasons, teams, missing cells over all columns, duplicates over all
    columns but ``match_id``, date range and outcome shares in percent. The
    table is read three times, so it should be a written one.
    """
    require_columns(features, ["season"] + schemas.FEATURE_INPUTS)
    fields = features.schema.fields
    missing = sum(
        (F.when(_is_missing(f), 1).otherwise(0) for f in fields), F.lit(0)
    )
    base = features.select(
        "*",
        missing.alias("_missing"),
        F.posexplode(F.array("home_team", "away_team")).alias("_pos", "_team"),
    )
    first = F.col("_pos") == 0
    main = base.groupBy("league_id").agg(
        F.count_if(first).alias("rows"),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("_team").alias("teams"),
        F.sum(F.when(first, F.col("_missing")).otherwise(0)).cast("long").alias("missing_cells"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(first & (F.col("target") == 1)).alias("_home"),
        F.count_if(first & (F.col("target") == 0)).alias("_draw"),
        F.count_if(first & (F.col("target") == 2)).alias("_away"),
    )
    # Nearly all rows differ, so a task has to hold all of its rows: more rows need more tasks.
    tasks = features.count() // ROWS_PER_TASK + 1
    dealt = features.repartition(tasks, *[c for c in features.columns if c != "match_id"])
    dups = duplicate_rows(dealt, ignore=["match_id"]).select("league_id", "duplicates")
    return main.join(dups, "league_id", "left").select(
        "league_id",
        "rows",
        "seasons",
        "teams",
        "missing_cells",
        F.coalesce("duplicates", F.lit(0)).cast("long").alias("duplicates"),
        "first_date",
        "last_date",
        (F.lit(100.0) * F.col("_home") / F.col("rows")).alias("home_pct"),
        (F.lit(100.0) * F.col("_draw") / F.col("rows")).alias("draw_pct"),
        (F.lit(100.0) * F.col("_away") / F.col("rows")).alias("away_pct"),
    )
