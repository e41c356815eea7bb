"""Title odds against all courses of small brackets, and their backtest against a plain loop."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from pitchside.operators.title_odds import title_odds_backtest

MATCH = "match_id long, league_id long, date timestamp_ntz, home_team string, away_team string, home_goals int, away_goals int"
TIE = "league_id long, bracket_id long, round int, pair int, home_team string, away_team string, winner string, recorded_at timestamp_ntz"
START = datetime(2021, 5, 1)
CLUBS = [f"Club {k:02}" for k in range(16)]  # made up for the test


def _champions(elo):
    """Each club's chance of the title: the winners' distribution of both halves, met in a final."""
    if len(elo) == 1:
        return {next(iter(elo)): 1.0}
    names = list(elo)
    halves = [_champions({k: elo[k] for k in part}) for part in (names[: len(names) // 2], names[len(names) // 2 :])]
    beats = lambda a, b: 1 / (1 + 10 ** ((elo[b] - elo[a]) / 400))
    return {
        a: p * sum(q * beats(a, b) for b, q in other.items())
        for own, other in (halves, halves[::-1])
        for a, p in own.items()
    }


def _bracket(league, bracket, clubs, champion, day):
    ties = [(league, bracket, 1, k, clubs[2 * k], clubs[2 * k + 1], None, START + timedelta(days=day + k)) for k in range(8)]
    return [*ties[::-1], (league, bracket, 4, 0, clubs[0], clubs[15], champion, START + timedelta(days=day + 30))]


def test_backtest_of_title_odds(spark):
    matches = [
        (1, 1, START - timedelta(days=1), CLUBS[0], CLUBS[1], 2, 0),
        (2, 1, START, CLUBS[5], CLUBS[0], 2, 0),  # at the very moment the bracket begins
        (3, 1, None, CLUBS[5], CLUBS[0], 2, 0),
    ]
    ties = [
        *_bracket(1, 10, CLUBS, CLUBS[0], 0),
        *_bracket(1, 11, CLUBS, CLUBS[7], -9),
        *_bracket(1, 12, CLUBS, "Another", 0),
        *_bracket(1, 13, [*CLUBS[:15], CLUBS[0]], CLUBS[0], 0),
        *_bracket(2, 14, CLUBS, None, 0),
    ]
    got = title_odds_backtest(spark.createDataFrame(matches, MATCH), spark.createDataFrame(ties, TIE)).collect()
    even = dict.fromkeys(CLUBS, 1500.0)
    known = [(_champions(even | {CLUBS[0]: 1516.0, CLUBS[1]: 1484.0}), CLUBS[0]), (_champions(even), CLUBS[7])]
    own = [odds[winner] for odds, winner in known]
    brier = [sum((p - (club == winner)) ** 2 for club, p in odds.items()) for odds, winner in known]
    assert [(r.league_id, r.brackets) for r in got] == [(1, 2)]
    expected = [sum(own) / 2, -sum(map(math.log, own)) / 2, sum(brier) / 2]
    assert [got[0].champion_p, got[0].log_loss, got[0].brier] == pytest.approx(expected, abs=1e-9)
