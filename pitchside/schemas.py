"""Declared schemas of every table the library reads or writes.

No schema is ever inferred: inference over many files is slow at scale and
turns team names that appear as JSON map keys into columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MATCH_LOG = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("fixture_id", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("home_xg", T.DoubleType()),
        T.StructField("away_xg", T.DoubleType()),
    ]
)
MATCH_COLUMNS = [f.name for f in MATCH_LOG.fields]

LEAGUES = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("list_pos", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

LEAGUE_ALIASES = T.StructType(
    [
        T.StructField("alias_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("alias", T.StringType()),
    ]
)

FIXTURE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEDULE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

KNOCKOUT_TIES = T.StructType(
    [
        T.StructField("tie_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("bracket_id", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("pair", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

ODDS_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# The feature table: identity columns, the six model inputs and the label.
FEATURE_INPUTS = [
    "home_elo_pre",
    "away_elo_pre",
    "home_scored_avg",
    "home_conceded_avg",
    "away_scored_avg",
    "away_conceded_avg",
]

FEATURES = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_INPUTS]
    + [T.StructField("target", T.IntegerType())]
)
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]

# A fixture object inside a landed API response body.
FIXTURE = T.StructType(
    [
        T.StructField("fixture_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField(
            "homeTeam",
            T.StructType(
                [
                    T.StructField("team_name", T.StringType()),
                    T.StructField("team_id", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "awayTeam",
            T.StructType(
                [
                    T.StructField("team_name", T.StringType()),
                    T.StructField("team_id", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "goals",
            T.StructType(
                [
                    T.StructField("home", T.IntegerType()),
                    T.StructField("away", T.IntegerType()),
                ]
            ),
        ),
        T.StructField(
            "league", T.StructType([T.StructField("stage", T.StringType())])
        ),
    ]
)

# Stage-odds document: five count maps, and the same five maps as shares under
# "probabilities". Quarter-final shares appear under one of three keys.
STAGE_MAPS = ["champions", "runners_up", "finalists", "semifinalists", "quarterfinalists"]
QUARTER_KEYS = ["P_Quarterfinal", "quarterfinalist", "quarterfinalists"]

TEAM_STATE = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("elo", T.DoubleType()),
        T.StructField("scored_avg", T.DoubleType()),
        T.StructField("conceded_avg", T.DoubleType()),
        T.StructField("matches_played", T.IntegerType()),
    ]
)
