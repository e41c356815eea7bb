"""Knockout brackets as tables: ties, stages reached, stage odds, rounds.

A bracket is a set of rows ``(league_id, bracket_id, round, pair, home_team,
away_team, winner)``; the winners of pairs ``2i`` and ``2i+1`` meet in pair
``i`` of the next round. Every operator works on any number of brackets at
once, and every shuffle is keyed by bracket, team or stage, never by league
alone, so one league holding a third of the brackets is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import decisive_odds, epoch_to_timestamp, expected_score, unit_hash

# Stage reached by the winner of each round, named by the clubs left.
ROUND_STAGES = {1: "quarterfinalist", 2: "semifinalist", 3: "finalist", 4: "champion"}
RUNNER_UP = "runner_up"
FINAL_ROUND = 4
STAGES = ["champion", "runner_up", "finalist", "semifinalist", "quarterfinalist"]


def dedupe_ties(ties: DataFrame) -> DataFrame:
    """One row per ``(bracket_id, round, pair)``: the latest recorded, then largest ``tie_id``.

    Spark turns the ``row_number() = 1`` filter into a per-partition group
    limit before the shuffle, so repeated ties are dropped map-side.
    """
    w = Window.partitionBy("bracket_id", "round", "pair").orderBy(
        F.col("recorded_at").desc_nulls_last(), F.col("tie_id").desc()
    )
    return ties.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def stage_reached(ties: DataFrame) -> DataFrame:
    """``(league_id, bracket_id, stage, team)`` for every stage a club reached.

    The winner of round r reaches the stage of round r; the other side of a
    decided final is the runner-up. Undecided ties reach nothing. Expects
    deduplicated ties.
    """
    stage = F.element_at(
        F.create_map(*[x for r, s in ROUND_STAGES.items() for x in (F.lit(r), F.lit(s))]),
        F.col("round"),
    )
    loser = F.when(F.col("winner") == F.col("home_team"), F.col("away_team")).otherwise(
        F.col("home_team")
    )
    entries = F.array(
        F.struct(stage.alias("stage"), F.col("winner").alias("team")),
        F.struct(
            F.when(F.col("round") == FINAL_ROUND, F.lit(RUNNER_UP)).alias("stage"),
            loser.alias("team"),
        ),
    )
    decided = ties.filter(F.col("winner").isNotNull())
    return (
        decided.select("league_id", "bracket_id", F.inline(entries))
        .filter(F.col("stage").isNotNull() & F.col("team").isNotNull())
    )


def brackets_per_league(ties: DataFrame) -> DataFrame:
    """Number of distinct brackets of each league."""
    return ties.groupBy("league_id").agg(F.count_distinct("bracket_id").alias("brackets"))


def stage_counts(ties: DataFrame) -> DataFrame:
    """Per league, stage and club: the number of distinct brackets it reached the stage in."""
    reached = stage_reached(dedupe_ties(ties)).distinct()
    return reached.groupBy("league_id", "stage", "team").agg(F.count(F.lit(1)).alias("n"))


def stage_odds(ties: DataFrame) -> DataFrame:
    """Stage counts divided by the league's number of brackets."""
    counts = stage_counts(ties)
    brackets = brackets_per_league(ties)
    return counts.join(brackets, "league_id").select(
        "league_id",
        "stage",
        "team",
        "n",
        (F.col("n") / F.col("brackets")).alias("p"),
    )


def stage_leaderboards(ties: DataFrame, k: int = 10) -> DataFrame:
    """Ranked clubs per league and stage by bracket count.

    All champions are kept; runners-up, finalists and semifinalists keep
    ranks 1 to ``k``. Ties in count go to the smaller name.
    """
    odds = stage_odds(ties).filter(F.col("stage").isin("champion", "runner_up", "finalist", "semifinalist"))
    w = Window.partitionBy("league_id", "stage").orderBy(F.col("n").desc(), F.col("team").asc())
    ranked = odds.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter((F.col("stage") == "champion") | (F.col("rank") <= k)).select(
        "league_id", "stage", "rank", "team", "n", "p"
    )


def odds_documents(ties: DataFrame) -> DataFrame:
    """Stage counts and shares nested into one results document per league.

    Each stage becomes a ``team -> n`` map and a ``team -> share`` map. A
    map holds the clubs of one league and stage, so its size is bounded by
    the number of clubs, not by the number of brackets.
    """
    odds = stage_odds(ties)
    brackets = brackets_per_league(ties)
    per_stage = odds.groupBy("league_id", "stage").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("team", "n")))).alias("counts"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("team", "p")))).alias("shares"),
    )
    docs = per_stage.groupBy("league_id").agg(
        *[
            F.first(F.when(F.col("stage") == s, F.col(c)), ignorenulls=True).alias(f"{c}_{s}")
            for s in STAGES
            for c in ("counts", "shares")
        ]
    )
    empty_counts = F.create_map().cast("map<string,bigint>")
    empty_shares = F.create_map().cast("map<string,double>")
    names = {
        "champion": "champions",
        "runner_up": "runners_up",
        "finalist": "finalists",
        "semifinalist": "semifinalists",
        "quarterfinalist": "quarterfinalists",
    }
    return brackets.join(docs, "league_id", "left").select(
        "league_id",
        F.col("brackets").alias("num_simulations"),
        *[F.coalesce(F.col(f"counts_{s}"), empty_counts).alias(names[s]) for s in STAGES],
        F.struct(
            *[F.coalesce(F.col(f"shares_{s}"), empty_shares).alias(names[s]) for s in STAGES]
        ).alias("probabilities"),
    )


def write_odds_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per league, one per line, to ``path``."""
    docs.write.mode("overwrite").json(path)


def bracket_report(ties: DataFrame) -> DataFrame:
    """Headline summary per league: title holders, favourite, spread and concentration.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of squared title
    shares. A league with no decided final has no favourite and an ``hhi``
    of 0.
    """
    brackets = brackets_per_league(ties)
    champions = stage_odds(ties).filter(F.col("stage") == "champion")
    best = F.min_by(F.struct("team", "p"), F.struct(-F.col("n"), F.col("team")))
    summary = champions.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("title_teams"),
        best.alias("_best"),
        F.min("p").alias("lowest_p"),
        F.sum(F.col("p") * F.col("p")).alias("hhi"),
    )
    return brackets.join(summary, "league_id", "left").select(
        "league_id",
        "brackets",
        F.coalesce("title_teams", F.lit(0)).cast("long").alias("title_teams"),
        F.col("_best.team").alias("favourite"),
        F.col("_best.p").alias("favourite_p"),
        "lowest_p",
        F.try_divide(F.col("_best.p"), F.col("lowest_p")).alias("spread"),
        F.coalesce("hhi", F.lit(0.0)).alias("hhi"),
    )


def advance_winners(ties: DataFrame) -> DataFrame:
    """Winners of every fully decided round become the next round's entrants.

    For each bracket and round 1 to 3 whose ties all have a winner: one row
    per tie with ``round + 1`` and ``slot = pair``. Slots ``2i`` and
    ``2i+1`` meet in pair ``i`` of the next round.
    """
    deduped = dedupe_ties(ties).filter(F.col("round").between(1, FINAL_ROUND - 1))
    w = Window.partitionBy("bracket_id", "round")
    open_ties = F.count_if(F.col("winner").isNull()).over(w)
    return (
        deduped.withColumn("_open", open_ties)
        .filter(F.col("_open") == 0)
        .select(
            "league_id",
            "bracket_id",
            (F.col("round") + 1).cast("int").alias("round"),
            F.col("pair").cast("int").alias("slot"),
            F.col("winner").alias("team"),
        )
    )


def pair_neighbours(entrants: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Pair a seeded field: slot ``2i`` hosts slot ``2i+1``.

    ``entrants`` has ``slot, team, elo, scored_avg, conceded_avg`` and the
    ``group`` columns that name one field (``league_id`` by default). An odd
    last slot is left out. One aggregate per pair, no self-join.
    """
    group = group or ["league_id"]
    carried = ["slot", "team", "elo", "scored_avg", "conceded_avg"]
    if "matches_played" in entrants.columns:
        carried.append("matches_played")
    state = F.struct(*carried)
    pairs = entrants.groupBy(*group, F.floor(F.col("slot") / 2).cast("int").alias("pair")).agg(
        F.min_by(state, F.col("slot")).alias("h"),
        F.max_by(state, F.col("slot")).alias("a"),
        F.count(F.lit(1)).alias("_n"),
    )
    return pairs.filter(
        (F.col("_n") == 2) & (F.col("h.slot") == 2 * F.col("pair"))
    ).select(
        *group,
        "pair",
        F.col("h.team").alias("home_team"),
        F.col("a.team").alias("away_team"),
        F.col("h.elo").alias("home_elo"),
        F.col("a.elo").alias("away_elo"),
        F.col("h.scored_avg").alias("home_scored_avg"),
        F.col("h.conceded_avg").alias("home_conceded_avg"),
        F.col("a.scored_avg").alias("away_scored_avg"),
        F.col("a.conceded_avg").alias("away_conceded_avg"),
        *(
            [F.col("h.matches_played").alias("home_matches_played"), F.col("a.matches_played").alias("away_matches_played")]
            if "matches_played" in carried
            else []
        ),
    )


def matchup_features(pairings: DataFrame, state: DataFrame) -> DataFrame:
    """The six model inputs of every pairing from both sides' state.

    Two inner equi-joins on ``(league_id, team)``: pairings whose teams lack
    a state are dropped. The state table has one row per team, so Spark
    broadcasts it when its measured size is under the broadcast threshold
    and sort-merges otherwise.
    """
    home = state.select(
        "league_id",
        F.col("team").alias("home_team"),
        F.col("elo").alias("home_elo_pre"),
        F.col("scored_avg").alias("home_scored_avg"),
        F.col("conceded_avg").alias("home_conceded_avg"),
        F.col("matches_played").alias("home_matches_played"),
    )
    away = state.select(
        "league_id",
        F.col("team").alias("away_team"),
        F.col("elo").alias("away_elo_pre"),
        F.col("scored_avg").alias("away_scored_avg"),
        F.col("conceded_avg").alias("away_conceded_avg"),
        F.col("matches_played").alias("away_matches_played"),
    )
    return pairings.join(home, ["league_id", "home_team"]).join(away, ["league_id", "away_team"])


def sample_outcomes(scored: DataFrame, seed: int, key: list[str]) -> DataFrame:
    """Draw a winner for each scored pairing.

    A draw is not allowed: the home side wins with chance
    ``p_home / (p_home + p_away)`` (0.5 if both are 0). The uniform number
    is a hash of the seed and the row's ``key`` columns, so the draw is the
    same on every run, at every partition count.
    """
    u = unit_hash(F.lit(seed), *[F.col(c) for c in key])
    q = decisive_odds(F.col("p_home"), F.col("p_away"))
    home_wins = u < q
    return scored.withColumn(
        "winner", F.when(home_wins, F.col("home_team")).otherwise(F.col("away_team"))
    ).withColumn("loser", F.when(home_wins, F.col("away_team")).otherwise(F.col("home_team")))


def apply_outcomes(decided: DataFrame, k: float = 32.0, scale: float = 400.0) -> DataFrame:
    """Update both sides' rating and form after a decided, scored tie.

    Each input row has both sides' state (``home_elo_pre`` ... and
    ``home_matches_played``), ``p_home``, ``p_away`` and ``winner``. Output
    is two rows per tie, role ``winner`` (s = 1) and ``loser`` (s = 0):
    ratings move by ``k * (s - E)``; with ``c = max(p_home, p_away) - 0.5``
    the winner's scored mean gains ``0.2 c`` and the loser's conceded mean
    ``0.15 c``, each clipped to [0.5, 3.5]; matches played grow by one.
    """
    home_won = F.col("winner") == F.col("home_team")
    c = F.greatest("p_home", "p_away") - F.lit(0.5)

    def clip(x):
        return F.least(F.greatest(x, F.lit(0.5)), F.lit(3.5))

    def side(role: str, is_winner: bool):
        # Pick the winner's or loser's columns from the home/away pair.
        def pick(suffix: str, other: bool = False):
            mine_home = home_won if is_winner else ~home_won
            if other:
                mine_home = ~mine_home
            return F.when(mine_home, F.col(f"home_{suffix}")).otherwise(F.col(f"away_{suffix}"))

        elo = pick("elo_pre")
        opp = pick("elo_pre", other=True)
        s = 1.0 if is_winner else 0.0
        expected = expected_score(elo, opp, scale)
        scored = pick("scored_avg")
        conceded = pick("conceded_avg")
        played = pick("matches_played")
        return F.struct(
            F.lit(role).alias("role"),
            pick("team").alias("team"),
            elo.alias("elo_before"),
            (elo + F.lit(k) * (F.lit(s) - expected)).alias("elo_after"),
            scored.alias("scored_before"),
            (clip(scored + F.lit(0.2) * c) if is_winner else scored).alias("scored_after"),
            conceded.alias("conceded_before"),
            (conceded if is_winner else clip(conceded + F.lit(0.15) * c)).alias("conceded_after"),
            played.cast("int").alias("matches_before"),
            (played + 1).cast("int").alias("matches_after"),
        )

    keep = [c for c in decided.columns]
    return decided.select(*keep, F.inline(F.array(side("winner", True), side("loser", False))))


def upcoming_fixtures(fixtures: DataFrame) -> DataFrame:
    """Fixtures not yet played: per ``fixture_id`` its latest record, kept if its status is NS.

    ``fixtures`` are the fixture rows of landed payloads (``fetched_at``,
    ``payload_id``, ``pos``, ``league_id`` and the fixture struct ``f``). The
    latest record is the one of latest ``fetched_at``, then ``payload_id``,
    then position; a fixture whose latest record has another status drops
    out. ``date`` is null if the record has no valid time.
    """
    newest = F.struct("fetched_at", "payload_id", "pos")
    keyed = fixtures.filter(F.col("f.fixture_id").isNotNull()).groupBy(F.col("f.fixture_id").alias("fixture_id"))
    latest = keyed.agg(F.max_by(F.struct("league_id", "f"), newest).alias("r"))
    return latest.filter(F.upper("r.f.status") == "NS").select(
        "fixture_id",
        "r.league_id",
        epoch_to_timestamp(F.col("r.f.timestamp")).alias("date"),
        F.col("r.f.homeTeam.team_name").alias("home_team"),
        F.col("r.f.awayTeam.team_name").alias("away_team"),
    )


def play_round(entrants: DataFrame, model, seed: int) -> tuple[DataFrame, DataFrame]:
    """Play one knockout round for every bracket in ``entrants`` at once.

    ``entrants`` has ``league_id, bracket_id, round, slot, team, elo,
    scored_avg, conceded_avg, matches_played``. Neighbouring slots are paired,
    scored with ``model``, a winner is drawn from the decisive odds with a
    hash of ``seed`` and the pairing's key, and both sides' state is updated.
    Returns the played pairings and the next round's entrants, whose slot is
    the pair number and whose state is the winner's updated state.
    """
    group = ["league_id", "bracket_id", "round"]
    pairs = pair_neighbours(entrants, group=group).withColumnRenamed(
        "home_elo", "home_elo_pre"
    ).withColumnRenamed("away_elo", "away_elo_pre")
    scored = model.score(pairs)
    sampled = sample_outcomes(scored, seed, group + ["pair"])
    updated = apply_outcomes(sampled)
    next_round = updated.filter(F.col("role") == "winner").select(
        "league_id",
        "bracket_id",
        (F.col("round") + 1).cast("int").alias("round"),
        F.col("pair").cast("int").alias("slot"),
        "team",
        F.col("elo_after").alias("elo"),
        F.col("scored_after").alias("scored_avg"),
        F.col("conceded_after").alias("conceded_avg"),
        F.col("matches_after").alias("matches_played"),
    )
    return sampled, next_round
