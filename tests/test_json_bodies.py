"""Landed JSON bodies: what counts as valid, and what a faulty part costs."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from pitchside.operators import features, ingest, odds

# Made-up bodies with one fault each.
FIXTURE = {"fixture_id": 1, "timestamp": 1600000000, "status": "FT", "goals": {"home": 1, "away": 0}}


def _payloads(spark, bodies):
    rows = [(k, 7, 2020, datetime(2021, 1, 1), 200, body) for k, body in enumerate(bodies)]
    columns = "payload_id long, league_id long, season_year int, fetched_at timestamp_ntz, http_status int, body string"
    return spark.createDataFrame(rows, columns)


def test_reasons_for_quarantine(spark):
    good = json.dumps({"fixtures": [FIXTURE]})
    bodies = [good, good + " x", '{"get": "a", "get": "b", "fixtures": []}', "[1]", '{"fixtures": 3}', "", "{}"]
    bodies += [json.dumps(good), good + ',"b":2', good + ',"value":{}', "\n " + good]
    got = {r.payload_id: r.reason for r in ingest.quarantine_payloads(_payloads(spark, bodies)).collect()}
    wrong = dict.fromkeys((1, 3, 5, 7, 8, 9), "unparsable")
    assert got == wrong | {4: "no_fixtures", 6: "no_fixtures"}


def test_faulty_fixtures_do_not_cost_the_others(spark):
    body = json.dumps({"fixtures": [5, FIXTURE, None, json.dumps(FIXTURE), {**FIXTURE, "fixture_id": 2}]})
    got = ingest.payload_fixtures(_payloads(spark, [body])).select("pos", "f.fixture_id", "f.goals.home").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (4, 2, 1)]


def _shares(spark, bodies):
    rows = [(k, 7, datetime(2021, 1, 1), body) for k, body in enumerate(bodies)]
    return odds.parse_documents(spark.createDataFrame(rows, "doc_id long, league_id long, written_at timestamp_ntz, body string"))


def test_only_json_numbers_are_shares(spark):
    champions = {"Xa": 0.25, "Yb": "0.5", "Zc": "NaN", "Qd": 1, "Re": None}
    body = json.dumps({"num_simulations": "many", "champions": [1], "probabilities": {"champions": champions}})
    row = _shares(spark, [body, body + "}", body + ',"b":2']).collect()
    assert [r.doc_id for r in row] == [0]
    assert row[0].champion == {"Xa": 0.25, "Yb": 0.0, "Zc": 0.0, "Qd": 1.0, "Re": 0.0}
    assert row[0].num_simulations is None
    spread = odds.competition_spread(_shares(spark, [body])).first()
    assert (spread.title_teams, spread.highest, spread.ratio) == (2, 1.0, pytest.approx(4.0))


def test_refreshed_league_without_features_loses_its_old_ones(spark, small_dir, scratch):
    from pitchside.sources.tables import read_match_log

    log = read_match_log(spark, small_dir).where("league_id IN (7, 1000)")
    table = features.feature_table(log)
    features.write_features_by_league(table, scratch)
    touched = spark.createDataFrame([(7,)], "league_id long")
    features.write_features_by_league(table.where("false"), scratch, only_leagues=touched)
    left = features.read_features(spark, scratch)
    assert {r.league_id for r in left.select("league_id").distinct().collect()} == {1000}
    assert left.count() == table.where("league_id = 1000").count()
