"""Readers and writers: JSON lines and arrays, CSV with awkward names, timestamps to the microsecond.

The team names below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

from pitchside import schemas
from pitchside.sources import sinks
from pitchside.sources.tables import read_match_arrays, read_matches_json


def _log(spark):
    rows = [
        (1, 7, 11, "2020-2021", datetime(2020, 9, 1, 18, 30, 0, 123456), "Côte, \"Nord\"", "Blå ", 2, 1, "H",
         None, "FT", "feed_api", datetime(2021, 1, 1), float("nan"), 0.5),
        (2, 7, None, "2020-2021", None, None, "Xa", None, None, None, "Final", None, "web_schedule",
         datetime(2021, 1, 2), None, None),
    ]
    return spark.createDataFrame(rows, schemas.MATCH_LOG)


def test_json_lines_round_trip_keeps_values(spark, scratch):
    df = _log(spark)
    sinks.write_json_lines(df, f"{scratch}/json")
    back = {r.match_id: r for r in sinks.read_json_lines(spark, f"{scratch}/json", schemas.MATCH_LOG).collect()}
    assert back[1].date == datetime(2020, 9, 1, 18, 30, 0, 123456)
    assert back[1].home_team == 'Côte, "Nord"' and back[1].away_team == "Blå "
    assert back[1].home_xg is None and back[1].away_xg == 0.5
    assert back[2].date is None and back[2].fixture_id is None


def test_json_array_file_is_read_whole(spark, scratch):
    records = [
        {"match_id": 5, "league_id": 1, "season": "2021-2022", "date": "2021-08-14T15:00:00",
         "home_team": "Ost", "away_team": "Vest", "home_goals": 1, "away_goals": 1, "result": "D",
         "source": "manual", "extracted_at": "2021-08-15T00:00:00", "home_xg": 1.2, "away_xg": 0.7},
        {"match_id": 6, "league_id": 1, "season": "2021-2022", "date": None, "home_team": "Vest",
         "away_team": "Ost", "source": "manual", "extracted_at": "2021-08-15T00:00:00"},
    ]
    Path(f"{scratch}/arr").mkdir()
    Path(f"{scratch}/arr/matches.json").write_text(json.dumps(records, indent=2), encoding="utf-8")
    got = {r.match_id: r for r in read_matches_json(spark, f"{scratch}/arr", multi_line=True).collect()}
    assert got[5].date == datetime(2021, 8, 14, 15) and got[5].result == "D" and got[5].home_xg == 1.2
    assert got[6].date is None and got[6].home_goals is None


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, scratch):
    df = _log(spark).select("match_id", "home_team", "away_team", "date")
    sinks.write_csv(df, f"{scratch}/csv")
    back = sinks.read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_arrays_with_a_match_per_line_are_read_in_parts(spark, scratch):
    lines = [f'{{"match_id": {k}, "home_team": "A ], {{ {k}", "date": "2020-01-01T10:00:00"}}' for k in range(3000)]
    Path(f"{scratch}/lines.json").write_text("[" + "\n,".join(lines) + "]\n")
    Path(f"{scratch}/fields.json").write_text("[\n{" + lines[0][1:-1].replace(", \"", ",\n\"") + "\n}\n]")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = read_match_arrays(spark, f"{scratch}/lines.json")
        assert found.rdd.getNumPartitions() > 1
        rows = found.orderBy("match_id").collect()
        assert [(r.match_id, r.home_team) for r in rows] == [(k, f"A ], {{ {k}") for k in range(3000)]
        assert read_match_arrays(spark, f"{scratch}/fields.json").collect() == rows[:1]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
