"""The leak-free feature table: pre-match ratings, venue form and the label.

``build_features`` is one lazy plan: the rating fold (one shuffle by league),
then two bounded windows for venue form (one shuffle each, by
``(league_id, team)``, which spreads a big league over many tasks), then the
label and the cold-start filter. Only the columns the table needs are read
from the log.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.functions.columns import encode_target
from pitchside.operators.ratings import (
    INITIAL_RATING,
    K_FACTOR,
    SCALE,
    chronological,
    elo_pre_match,
)
from pitchside.sources.sinks import write_snapshot

FORM_WINDOW = 5
FORM_COLUMNS = [
    "home_scored_avg",
    "home_conceded_avg",
    "away_scored_avg",
    "away_conceded_avg",
]

_FOLD_INPUT = [
    "league_id",
    "match_id",
    "season",
    "date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
]


def _previous(window_size: int, team: str) -> Window:
    return (
        Window.partitionBy("league_id", team)
        .orderBy(*chronological())
        .rowsBetween(-window_size, -1)
    )


def home_form(matches: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """Mean goals scored and conceded over the home team's previous home matches.

    Missing goals take a slot in the window but not the mean.
    """
    w = _previous(window_size, "home_team")
    return matches.withColumn("home_scored_avg", F.avg("home_goals").over(w)).withColumn(
        "home_conceded_avg", F.avg("away_goals").over(w)
    )


def away_form(matches: DataFrame, window_size: int = FORM_WINDOW) -> DataFrame:
    """The same over the away team's previous away matches; it scores ``away_goals``."""
    w = _previous(window_size, "away_team")
    return matches.withColumn("away_scored_avg", F.avg("away_goals").over(w)).withColumn(
        "away_conceded_avg", F.avg("home_goals").over(w)
    )


@dataclass
class FeatureBuild:
    """A feature table and the observation that counts its dropped rows.

    The counts are filled in once an action (such as the write) has run the
    plan: ``observation.get`` gives ``rows_in`` and ``dropped_cold_start``.
    The observation is ``None`` when the build was asked not to observe.
    """

    features: DataFrame
    observation: Observation | None


def build_features(
    matches: DataFrame,
    window_size: int = FORM_WINDOW,
    initial: float = INITIAL_RATING,
    k: float = K_FACTOR,
    scale: float = SCALE,
    drop_unplayed: bool = False,
    observe: bool = True,
) -> FeatureBuild:
    """Match log to feature table.

    Ratings come from the fold in :mod:`pitchside.operators.ratings`; form
    from the previous ``window_size`` home (or away) matches of the same
    team in the same league. Rows whose four form values are not all present
    are dropped (cold start) and counted. ``drop_unplayed`` removes matches
    with a missing goal before anything is computed.
    """
    log = matches.select(*_FOLD_INPUT)
    if drop_unplayed:
        log = log.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    rated = elo_pre_match(log, initial=initial, k=k, scale=scale)
    formed = away_form(home_form(rated, window_size), window_size)
    complete = F.lit(True)
    for c in FORM_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    labelled = formed.withColumn("target", encode_target(F.col("result"))).withColumn(
        "_complete", complete
    )
    observation = None
    observed = labelled
    if observe:
        # Each build gets its own metric name, so two builds can share a plan.
        observation = Observation(f"build_features_{uuid.uuid4().hex}")
        observed = labelled.observe(
            observation,
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(~F.col("_complete")).alias("dropped_cold_start"),
        )
    features = observed.filter(F.col("_complete")).select(*schemas.FEATURE_COLUMNS)
    return FeatureBuild(features, observation)


def feature_table(matches: DataFrame, **kwargs) -> DataFrame:
    """Just the feature table of :func:`build_features`, with no row counts observed."""
    return build_features(matches, observe=False, **kwargs).features


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature table as Parquet partitioned by season, replacing ``path``."""
    write_snapshot(features, path, partition_by=["season"])


def write_features_by_league(features: DataFrame, path: str, only_leagues: DataFrame | None = None) -> None:
    """Write the feature table partitioned by league.

    With ``only_leagues(league_id)`` just those leagues' folders are replaced,
    also of leagues that have no features any more; every other league's files
    stay as they were. Each of them gets one row without a match, so that its
    folder is always written; :func:`read_features` leaves those rows out.
    """
    if only_leagues is not None:
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in features.schema if f.name != "league_id"]
        features = features.unionByName(only_leagues.select("league_id", *empty))
    mode = "static" if only_leagues is None else "dynamic"
    (
        features.hint("rebalance", "league_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("league_id")
        .parquet(path)
    )


def read_features(spark, path: str) -> DataFrame:
    """Read a written feature table back, with its declared schema and column order."""
    stored = spark.read.schema(schemas.FEATURES).parquet(path).select(*schemas.FEATURE_COLUMNS)
    return stored.filter(F.col("match_id").isNotNull())
