"""Jobs over the stored match log: features, ratings, teams and quality.

Every job takes a session and the folder holding the stored tables, and
returns a DataFrame. Jobs that must leave files behind (a feature snapshot,
an export) write them under a fresh folder of the session's checkpoint root
and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.operators import features as feat
from pitchside.operators import ingest, knockout, previews, quality, ratings, standings, teams, title_odds
from pitchside.session import run_folder
from pitchside.sources import sinks
from pitchside.sources.tables import (
    read_fixture_payloads,
    read_knockout_ties,
    read_match_log,
    scan,
    table_path,
)

log = logging.getLogger(__name__)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_table(read_match_log(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the feature table, write it partitioned by season and read it back.

    ``out`` is replaced by the new table (a fresh folder of the shared work
    folder by default). Logs how many rows were read and how many were
    dropped for missing form.
    """
    build = feat.build_features(read_match_log(spark, data_dir))
    path = out or run_folder(spark, "features")
    feat.write_features(build.features, path)
    log.info("features written to %s: %s", path, build.observation.get)
    return feat.read_features(spark, path)


def rating_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rating before and after every match it played."""
    log_df = read_match_log(spark, data_dir).select(
        "league_id", "match_id", "date", "home_team", "away_team", "home_goals", "away_goals"
    )
    return ratings.rating_trajectories(ratings.elo_pre_match(log_df)).select(
        "league_id", "match_id", "side", "team", "elo_pre", "elo_post"
    )


def elo_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rating after its last match, with its number of matches."""
    log_df = read_match_log(spark, data_dir).select(
        "league_id", "match_id", "date", "home_team", "away_team", "home_goals", "away_goals"
    )
    return ratings.elo_final(ratings.elo_pre_match(log_df))


def latest_team_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.latest_team_state(_features(spark, data_dir))


def highest_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.highest_rated(teams.latest_team_state(_features(spark, data_dir)))


def seed_top_n(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    return teams.seed_top_n(teams.latest_team_state(_features(spark, data_dir)), n)


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.distinct_teams(read_match_log(spark, data_dir))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_appearances(read_match_log(spark, data_dir))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log in chronological order with its 1-based position."""
    return sinks.with_position(read_match_log(spark, data_dir), ratings.chronological())


def preview_matches(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows of smallest storage id, to check a load."""
    return read_match_log(spark, data_dir).orderBy("match_id").limit(n)


def export_matches_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as JSON lines with ISO-8601 timestamps and read it back."""
    path = run_folder(spark, "matches_json")
    sinks.write_json_lines(read_match_log(spark, data_dir), path)
    return sinks.read_json_lines(spark, path, schemas.MATCH_LOG)


def features_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as CSV with a header and read it back."""
    path = run_folder(spark, "features_csv")
    sinks.write_csv(_features(spark, data_dir), path)
    return sinks.read_csv(spark, path, schemas.FEATURES)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_distribution(_features(spark, data_dir))


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.season_counts(read_match_log(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.numeric_profile(_features(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_summary(read_match_log(spark, data_dir))


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells of the stored log, NaN expected goals included."""
    raw = scan(spark, table_path(data_dir, "match_log"), schemas.MATCH_LOG, keep_nan=True)
    return quality.missing_cells(raw)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row, ignoring storage id and time; NaN equals NaN."""
    raw = scan(spark, table_path(data_dir, "match_log"), schemas.MATCH_LOG, keep_nan=True)
    return quality.duplicate_rows(raw, ignore=["match_id", "extracted_at"])


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_teams(read_match_log(spark, data_dir))


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check of the feature table of the stored log, which is built and written once for it."""
    return quality.feature_quality_report(sinks.write_and_read(_features(spark, data_dir), run_folder(spark, "checked_features")))


def rating_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, whether the final ratings sum to 1500 times the teams seen."""
    return ratings.rating_conservation(elo_final(spark, data_dir))


def deduplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log reduced to one row per real match."""
    return standings.deduplicate_matches(read_match_log(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league table of every competition and season."""
    return standings.season_standings(deduplicate_matches(spark, data_dir))


def fixture_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upcoming fixture with its teams' earlier meetings and latest five results, names without outer spaces."""
    upcoming = knockout.upcoming_fixtures(ingest.payload_fixtures(read_fixture_payloads(spark, data_dir)))
    names = {c: F.trim(c) for c in ("home_team", "away_team")}
    return previews.fixture_previews(
        deduplicate_matches(spark, data_dir), upcoming.dropna(subset=list(names)).withColumns(names)
    )


def rating_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well ratings foretold the winners of recorded knockout ties, per league."""
    ties = knockout.dedupe_ties(read_knockout_ties(spark, data_dir))
    return ratings.rating_backtest(read_match_log(spark, data_dir), ties)


def title_odds_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well title odds from before each recorded bracket foretold its champion, per league."""
    ties = knockout.dedupe_ties(read_knockout_ties(spark, data_dir))
    return title_odds.title_odds_backtest(read_match_log(spark, data_dir), ties)
