"""Jobs over stage-odds documents: the tables behind the report and the dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import features as feat
from pitchside.operators import odds, teams
from pitchside.session import run_folder
from pitchside.sources import sinks
from pitchside.sources.tables import read_match_log, read_odds_documents

log = logging.getLogger(__name__)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.parse_documents(read_odds_documents(spark, data_dir))


def _shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.team_shares(read_odds_documents(spark, data_dir))


def odds_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The odds table behind the report charts, with the chart tables written beside it.

    Returns, per document and club with a title share, its five stage
    shares, its rank by title share and its top-quartile flag. Also writes
    the expected clubs left per stage, box statistics per stage, the summary
    per document, the top 3, 5 and 8 contenders and the progression matrix.
    """
    folder = out or run_folder(spark, "odds_report")
    shares = _shares(spark, data_dir).persist()
    table = sinks.write_and_read(odds.champion_table(shares), f"{folder}/odds_table")
    sinks.write_snapshot(odds.stage_funnel(shares), f"{folder}/stage_funnel")
    sinks.write_snapshot(odds.stage_distribution(shares), f"{folder}/stage_distribution")
    sinks.write_snapshot(odds.odds_summary(table), f"{folder}/summary")
    for k in (3, 5, 8):
        sinks.write_snapshot(odds.top_contenders(table, k), f"{folder}/top_{k}")
    sinks.write_snapshot(odds.progression_matrix(table), f"{folder}/progression")
    shares.unpersist()
    return table.select(
        "doc_id", "league_id", "team", "p_champion", "p_runner_up", "p_finalist",
        "p_semifinalist", "p_quarterfinalist", "rank", "top_quartile",
    )


def odds_table_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's odds table: every club with a semifinal share."""
    return odds.odds_table_all(_shares(spark, data_dir))


def concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl-Hirschman index of title odds per document."""
    return odds.concentration_hhi(_parsed(spark, data_dir))


def competition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title holders and the ratio of highest to lowest title odds per document."""
    return odds.competition_spread(_parsed(spark, data_dir))


def favourite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The club with the highest title odds per document."""
    return odds.favourite(_parsed(spark, data_dir))


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite, top-rated club, concentration and spread per document."""
    state = teams.latest_team_state(feat.feature_table(read_match_log(spark, data_dir)))
    return odds.dashboard_headlines(_parsed(spark, data_dir), teams.highest_rated(state))


def approx_stage_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of stage shares over all documents and clubs, per stage."""
    return odds.approx_stage_quartiles(_shares(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected clubs left per stage and document: the field size, then the sums of stage shares."""
    return odds.stage_funnel(_shares(spark, data_dir))


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and stage: exact quartiles, 1.5 IQR whiskers, outliers, mean and population deviation."""
    return odds.stage_distribution(_shares(spark, data_dir))


def odds_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: clubs with a title share, favourite, underdog and mean share per stage."""
    return odds.odds_summary(odds.champion_table(_shares(spark, data_dir)))


def top_contenders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` clubs of highest title share per document, with all their stage shares."""
    return odds.top_contenders(odds.champion_table(_shares(spark, data_dir)), k)


def progression_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semifinal, final and title shares in percent (two places) per club, ordered by title odds."""
    return odds.progression_matrix(odds.champion_table(_shares(spark, data_dir)))


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, stage and club: the change of its odds since the league's previous document, and whether chance explains it."""
    return odds.odds_movement(odds.stage_tallies(read_odds_documents(spark, data_dir)))
