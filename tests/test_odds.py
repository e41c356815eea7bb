"""Stage-odds documents: dirty bodies, per-document figures and box statistics.

The documents below are made up for the tests.
"""

from __future__ import annotations

import json
import math
from datetime import datetime

import numpy as np

from pitchside import schemas
from pitchside.operators import odds


def _docs(spark, bodies):
    rows = [(i + 1, 100 + i, datetime(2024, 1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.ODDS_DOCUMENTS)


FULL = {
    "num_simulations": 10,
    "champions": {"Ava": 5, "Bex": 3, "Cél": 2},
    "probabilities": {
        "champions": {"Ava": 0.5, "Bex": 0.3, "Cél": 0.2},
        "runners_up": {"Bex": 0.4, "Dov": 0.6},
        "finalists": {"Ava": 0.7, "Bex": 0.7, "Cél": 0.3, "Dov": 0.3},
        "semifinalists": {"Ava": 0.9, "Bex": 0.9, "Cél": 0.8, "Dov": 0.9, "Eir": 0.5},
        "quarterfinalist": {"Ava": 1.0, "Bex": 1.0, "Cél": 1.0, "Dov": 1.0, "Eir": 1.0, "Fyn": 1.0},
    },
}
ODD_KEYS = {
    "num_simulations": 4,
    "champions": {"Gus": 4},
    "quarterfinalists": {"Gus": 4, "Hal": 4},
    "probabilities": {"champions": {"Gus": "n/a", "Hal": 0.0}, "P_Quarterfinal": {"Gus": 1.0}},
}
EMPTY = {"num_simulations": 0, "probabilities": {"champions": {}}}


def test_dirty_documents_read_with_declared_schema(spark):
    docs = _docs(spark, [json.dumps(FULL), json.dumps(ODD_KEYS, indent=2), json.dumps(EMPTY), '{"probabilities": {'])
    parsed = odds.parse_documents(docs)
    assert sorted(r.doc_id for r in parsed.collect()) == [1, 2, 3]

    shares = {(r.doc_id, r.team): r for r in odds.team_shares(docs).collect()}
    assert shares[(1, "Cél")].p_champion == 0.2 and shares[(1, "Fyn")].p_quarterfinalist == 1.0
    assert shares[(1, "Eir")].p_champion == 0.0
    assert shares[(2, "Gus")].p_champion == 0.0  # a share that is not a number counts as 0
    assert shares[(2, "Gus")].p_quarterfinalist == 1.0  # read under its alternative key
    assert shares[(2, "Hal")].p_quarterfinalist == 0.0  # present only in a count map

    hhi = {r.doc_id: r.hhi for r in odds.concentration_hhi(parsed).collect()}
    assert math.isclose(hhi[1], 0.25 + 0.09 + 0.04) and hhi[2] == 0.0 and hhi[3] == 0.0
    spread = {r.doc_id: r for r in odds.competition_spread(parsed).collect()}
    assert (spread[1].title_teams, spread[1].highest, spread[1].lowest) == (3, 0.5, 0.2)
    assert math.isclose(spread[1].ratio, 2.5)
    assert (spread[3].title_teams, spread[3].highest, spread[3].ratio) == (0, None, None)
    fav = {r.doc_id: (r.team, r.p) for r in odds.favourite(parsed).collect()}
    assert fav == {1: ("Ava", 0.5), 2: (None, 0.0), 3: (None, 0.0)}


def test_favourite_ties_go_to_the_smaller_name(spark):
    body = {"probabilities": {"champions": {"Zed": 0.4, "Amy": 0.4, "Bo": 0.2}}}
    fav = odds.favourite(odds.parse_documents(_docs(spark, [json.dumps(body)]))).collect()[0]
    assert (fav.team, fav.p) == ("Amy", 0.4)


def test_odds_tables_keep_true_quarter_final_shares(spark):
    docs = _docs(spark, [json.dumps(FULL)])
    shares = odds.team_shares(docs)
    table = {r.team: r for r in odds.odds_table_all(shares).collect()}
    assert set(table) == {"Ava", "Bex", "Cél", "Dov", "Eir"}  # Fyn is only in the quarter-final map
    assert table["Dov"].p_quarterfinalist == 1.0
    champions = {r.team: r for r in odds.champion_table(shares).collect()}
    assert [champions[t].rank for t in ("Ava", "Bex", "Cél")] == [1, 2, 3]
    q3 = np.percentile([0.5, 0.3, 0.2], 75)
    assert {t for t, r in champions.items() if r.top_quartile} == {t for t, r in champions.items() if r.p_champion >= q3}


def test_funnel_and_box_statistics(spark):
    docs = _docs(spark, [json.dumps(FULL)])
    shares = odds.team_shares(docs)
    funnel = {r.stage: r.expected_clubs for r in odds.stage_funnel(shares).collect()}
    assert funnel["field"] == 6.0 and math.isclose(funnel["champion"], 1.0)
    assert math.isclose(funnel["semifinalist"], 4.0) and math.isclose(funnel["quarterfinalist"], 6.0)

    box = {r.stage: r for r in odds.stage_distribution(shares).collect()}
    semis = np.array([0.9, 0.9, 0.8, 0.9, 0.5, 0.0])
    q1, med, q3 = np.percentile(semis, [25, 50, 75])
    got = box["semifinalist"]
    assert math.isclose(got.q1, q1) and math.isclose(got.median, med) and math.isclose(got.q3, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = semis[(semis >= lo) & (semis <= hi)]
    assert math.isclose(got.whisker_low, inside.min()) and math.isclose(got.whisker_high, inside.max())
    assert sorted(got.outliers) == sorted(semis[(semis < lo) | (semis > hi)].tolist())
    assert math.isclose(got.mean, semis.mean()) and math.isclose(got.std, semis.std())


def test_approx_quartiles_within_rank_error(spark, small_dir):
    from pitchside.plans import odds as odds_jobs
    from pitchside.sources.tables import read_odds_documents

    approx = {r.stage: r for r in odds_jobs.approx_stage_quartiles(spark, small_dir).collect()}
    long = odds.long_shares(odds.team_shares(read_odds_documents(spark, small_dir))).toPandas()
    for stage, values in long.groupby("stage")["p"]:
        v = np.sort(values.to_numpy())
        n = len(v)
        assert approx[stage].n == n
        for q, got in ((0.25, approx[stage].q1), (0.5, approx[stage].median), (0.75, approx[stage].q3)):
            lo = np.searchsorted(v, got, side="left")
            hi = np.searchsorted(v, got, side="right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_odds_movement(spark):
    bodies = [
        (4, 7, 2, '{"num_simulations": 100, "champions": {"Ava": 80, "Bex": 20}, "finalists": {"Ava": 90, "Bex": "x"}}'),
        (1, 7, 1, '{"num_simulations": 50, "champions": {"Ava": 10, "C\\u00e9l": 40, "Bex": 51}}'),
        (3, 7, 1, '{"num_simulations": "50", "champions": {"Ava": 50}}'),
        (5, 7, 1, '{"num_simulations": 0, "champions": {"Ava": 0}}'),
        (6, 7, 1, '{"num_simulations": 50, "champions": {"Ava": 50}} more'),
        (2, 7, 2, '{"num_simulations": 100, "champions": {"Ava": 20, "Cél": 80}}'),
        (9, 8, 1, '{"num_simulations": 10, "champions": {"Ava": 10}}'),
    ]
    docs = spark.createDataFrame([(i, k, datetime(2024, 1, day), b) for i, k, day, b in bodies], schemas.ODDS_DOCUMENTS)
    got = {(r.doc_id, r.stage, r.team): r for r in odds.odds_movement(odds.stage_tallies(docs)).collect()}
    found = {key: (r.previous_doc_id, r.p_before, r.p_after, r.moved) for key, r in got.items()}
    assert found == {
        (2, "champion", "Ava"): (1, 0.2, 0.2, False),
        (2, "champion", "Cél"): (1, 0.8, 0.8, False),
        (4, "champion", "Ava"): (2, 0.2, 0.8, True),
        (4, "champion", "Bex"): (2, 0.0, 0.2, True),
        (4, "champion", "Cél"): (2, 0.8, 0.0, True),
        (4, "finalist", "Ava"): (2, 0.0, 0.9, True),
    }
    row = got[4, "champion", "Ava"]
    assert math.isclose(row.change, 0.6) and math.isclose(row.margin, 1.96 * math.sqrt(0.25 * 0.02))
