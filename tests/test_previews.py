"""Rating backtests and fixture previews against plain loops over made-up matches."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from pitchside.operators import previews, ratings

MATCH = "match_id long, league_id long, date timestamp_ntz, home_team string, away_team string, home_goals int, away_goals int"
START = datetime(2020, 1, 1)
TEAMS = ["Xa", "Yb", "Zc", "Qd", None]


@pytest.fixture(scope="module")
def log():
    """Matches on few days, so that many fall on the moment of a tie or fixture."""
    draw = random.Random(4)
    rows = []
    for k in range(300):
        day = START + timedelta(days=draw.randint(0, 30)) if k % 9 else None
        goals = [draw.choice([None, 0, 1, 2, 3]) for _ in range(2)]
        rows.append((draw.randint(0, 10**6), draw.choice([1, 2]), day, draw.choice(TEAMS), draw.choice(TEAMS), *goals))
    return rows


def _ratings_before(log, league, moment):
    elo = {}
    for _, lg, day, home, away, hg, ag in sorted(log, key=lambda r: (r[2] or START, r[0])):
        if lg != league or day is None or day >= moment:
            continue
        rh, ra = elo.get(home, 1500.0), elo.get(away, 1500.0)
        won = 0.5 if hg is None or ag is None or hg == ag else float(hg > ag)
        gain = 32 * (won - 1 / (1 + 10 ** ((ra - rh) / 400)))
        if home == away:
            elo[home] = rh
        else:
            elo[home], elo[away] = rh + gain, ra - gain
    return elo


def test_backtest_equals_a_loop_over_earlier_matches(spark, log):
    draw = random.Random(8)
    ties = []
    for _ in range(60):
        home, away = draw.sample(["Xa", "Yb", "Zc", "Qd", "New"], 2)
        winner = draw.choice([home, away, home, away, None, "Other"])
        ties.append((draw.choice([1, 2, 3]), START + timedelta(days=draw.randint(0, 32)), home, away, winner))
    columns = "league_id long, recorded_at timestamp_ntz, home_team string, away_team string, winner string"
    got = {r.league_id: r for r in ratings.rating_backtest(spark.createDataFrame(log, MATCH), spark.createDataFrame(ties, columns)).collect()}
    assert set(got) == {t[0] for t in ties if t[4] in t[2:4]}
    for league, row in got.items():
        known = []
        for lg, moment, home, away, winner in ties:
            if lg == league and winner in (home, away):
                elo = _ratings_before(log, league, moment)
                rh, ra = elo.get(home, 1500.0), elo.get(away, 1500.0)
                chance, won = 1 / (1 + 10 ** ((ra - rh) / 400)), winner == home
                hit = 0.5 if rh == ra else float((rh > ra) == won)
                known.append((home not in elo or away not in elo, hit, (chance - won) ** 2, -math.log(chance if won else 1 - chance)))
        means = [sum(x) / len(known) for x in list(zip(*known))[1:]]
        assert (row.ties, row.unrated) == (len(known), sum(x[0] for x in known))
        assert [row.hit_rate, row.brier, row.log_loss] == pytest.approx(means, abs=1e-9)


def test_a_match_at_the_moment_of_a_tie_does_not_count(spark):
    moment = START + timedelta(days=1)
    matches = spark.createDataFrame([(1, 1, moment, "Xa", "Yb", 3, 0), (2, 1, None, "Xa", "Yb", 3, 0)], MATCH)
    asked = spark.createDataFrame([(1, moment, "Xa", "Yb")], "league_id long, date timestamp_ntz, home_team string, away_team string")
    assert [(r.home_elo, r.away_elo) for r in ratings.ratings_at(matches, asked).collect()] == [(None, None)]


def test_previews_equal_a_loop_over_earlier_matches(spark, log):
    draw = random.Random(6)
    fixtures = [
        (k, draw.choice([1, 2]), START + timedelta(days=draw.randint(0, 32)) if k % 5 else None, *draw.sample(["Xa", "Yb", "Zc", "New"], 2))
        for k in range(50)
    ]
    columns = "fixture_id long, league_id long, date timestamp_ntz, home_team string, away_team string"
    got = previews.fixture_previews(spark.createDataFrame(log, MATCH), spark.createDataFrame(fixtures, columns))
    expected = []
    for fixture in fixtures:
        _, league, moment, home, away = fixture
        history = sorted(
            (r for r in log if r[1] == league and None not in r and (moment is None or r[2] < moment)), key=lambda r: (r[2], r[0])
        )

        def result(r, team):
            own, other = r[5:] if r[3] == team else r[:4:-1]
            return "W" if own > other else "L" if own < other else "D"

        met = [r for r in history if {r[3], r[4]} == {home, away}]
        results = "".join(result(r, home) for r in met)
        latest = ["".join(result(r, t) for r in history[::-1] if t in r[3:5])[:5] for t in (home, away)]
        counts = len(met), results.count("W"), results.count("D"), results.count("L")
        expected.append((*fixture, *counts, met[-1][2] if met else None, *latest))
    order = ["fixture_id", "league_id", "date", "home_team", "away_team", "meetings", "home_wins", "draws", "away_wins", "last_meeting", "home_last5", "away_last5"]
    assert got.columns == order
    assert sorted(map(tuple, got.collect())) == expected
