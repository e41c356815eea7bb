"""Bracket tables: stage laws, duplicate ties, documents and next-round entrants.

The brackets and club names below are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.operators import knockout

CLUBS = [f"C{i:02d}" for i in range(16)]


def _bracket(bracket_id, league_id, first_tie_id, winners_pick, decided_rounds=4):
    """One 16-club bracket; ``winners_pick(home, away)`` names the winner of each tie."""
    rows = []
    entrants = list(CLUBS)
    tie_id = first_tie_id
    for rnd in range(1, 5):
        nxt = []
        for pair in range(len(entrants) // 2):
            home, away = entrants[2 * pair], entrants[2 * pair + 1]
            winner = winners_pick(home, away) if rnd <= decided_rounds else None
            rows.append((tie_id, league_id, bracket_id, rnd, pair, home, away, winner, datetime(2024, 1, rnd)))
            tie_id += 1
            nxt.append(winner)
        if rnd >= decided_rounds:
            break
        entrants = nxt
    return rows


def _ties(spark, rows):
    return spark.createDataFrame(rows, schemas.KNOCKOUT_TIES)


def test_every_decided_bracket_gives_8_4_2_1_1(spark):
    rows = _bracket(1, 7, 1, min) + _bracket(2, 7, 100, max) + _bracket(3, 9, 200, min, decided_rounds=2)
    # A repeated tie under a new id, recorded later with a different winner, replaces the first copy.
    first_final = next(r for r in rows if r[2] == 1 and r[3] == 4)
    rows.append((999, 7, 1, 4, 0, first_final[5], first_final[6], first_final[6], datetime(2024, 2, 1)))
    odds = knockout.stage_odds(_ties(spark, rows))
    totals = {(r.league_id, r.stage): r.t for r in odds.groupBy("league_id", "stage").agg(F.sum("p").alias("t")).collect()}
    for stage, expected in [("quarterfinalist", 8), ("semifinalist", 4), ("finalist", 2), ("champion", 1), ("runner_up", 1)]:
        assert math.isclose(totals[(7, stage)], expected)
    assert (9, "finalist") not in totals and math.isclose(totals[(9, "semifinalist")], 4)
    champs = {r.team: r.n for r in odds.filter("league_id = 7 AND stage = 'champion'").collect()}
    assert champs == {first_final[6]: 1, "C15": 1}


def test_advance_winners_only_from_fully_decided_rounds(spark):
    rows = _bracket(1, 7, 1, min, decided_rounds=2)
    # Leave one round-2 tie undecided: round 3 gets no entrants from this bracket.
    rows = [r if not (r[3] == 2 and r[4] == 3) else r[:7] + (None,) + r[8:] for r in rows]
    got = knockout.advance_winners(_ties(spark, rows)).collect()
    assert {r.round for r in got} == {2}
    assert sorted((r.slot, r.team) for r in got) == [(i, min(CLUBS[2 * i], CLUBS[2 * i + 1])) for i in range(8)]
