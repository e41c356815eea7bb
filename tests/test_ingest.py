"""Ingestion rules on small hand-built inputs: merge, payloads, pages, league lookup.

All team names, bodies and pages below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

import pandas as pd

from pitchside import schemas
from pitchside.operators import ingest

T0 = datetime(2020, 1, 1)
T = "2026-01-01 00:00:00"


def _log(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in schemas.MATCH_COLUMNS}
        base.update(r)
        full.append(tuple(base[c] for c in schemas.MATCH_COLUMNS))
    return spark.createDataFrame(full, schemas.MATCH_LOG)


def _stored(**kw):
    row = dict(
        league_id=7, season="2020-2021", home_goals=1, away_goals=0, result="H", stage="Group A",
        status="FT", source="feed_api", extracted_at=T0, home_xg=1.5, away_xg=0.5,
    )
    row.update(kw)
    return row


def _records(spark, rows):
    fields = [f for f in schemas.MATCH_LOG.fields if f.name not in ("match_id", "home_xg", "away_xg")]
    order = "struct<fetched_at:timestamp_ntz,id:bigint,pos:bigint>"
    df = spark.createDataFrame(
        [tuple(r.get(f.name) for f in fields) + (r["_order"],) for r in rows],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + f", _order {order}",
    )
    return df


def _record(fixture_id, home, away, date, hg, ag, fetched, pid=1, pos=0, **kw):
    r = dict(
        league_id=7, fixture_id=fixture_id, season="2020-2021", date=date, home_team=home, away_team=away,
        home_goals=hg, away_goals=ag, result=None if hg is None or ag is None else ("H" if hg > ag else "A" if hg < ag else "D"),
        stage="Group A", status="FT", source="feed_api", extracted_at=datetime(2026, 1, 1),
        _order=(fetched, pid, pos),
    )
    r.update(kw)
    return r


def test_merge_updates_every_stored_copy_keeps_untouched_rows_and_numbers_new_rows(spark):
    d1 = datetime(2020, 9, 1, 18, 0)
    log = _log(
        spark,
        [
            dict(match_id=10, fixture_id=1, date=d1, home_team="Xa", away_team="Yb", **_stored()),
            dict(match_id=11, fixture_id=1, date=d1, home_team="Xa", away_team="Yb", **_stored()),
            dict(match_id=12, fixture_id=2, date=None, home_team="Xa", away_team="Zc", **_stored(home_goals=0, away_goals=0, result="D")),
            dict(match_id=13, fixture_id=None, date=d1, home_team="Qd", away_team="Re", **_stored(source="web_schedule", status=None)),
        ],
    )
    recs = _records(
        spark,
        [
            _record(1, "Xa", "Yb", d1, 2, 0, datetime(2021, 1, 2)),  # newest: a corrected score
            _record(1, "Xa", "Yb", d1, 1, 0, datetime(2021, 1, 1)),  # older copy loses
            _record(2, "Xa", "Zc", None, 0, 0, datetime(2021, 1, 1)),  # null date matches null
            _record(4, "Ne", "Wf", d1, 1, 1, datetime(2021, 1, 5)),
            _record(3, "Ne", "Wg", d1, 0, 3, datetime(2021, 1, 3)),
        ],
    )
    merge = ingest.merge_records(log, recs, ingest.API_KEY, ingest.API_FIELDS)
    out = {r.match_id: r for r in merge.log.collect()}
    assert len(out) == 6
    for mid in (10, 11):
        assert (out[mid].home_goals, out[mid].away_goals) == (2, 0)
        assert out[mid].extracted_at == datetime(2026, 1, 1)
        assert out[mid].home_xg == 1.5 and out[mid].league_id == 7
    assert out[12].extracted_at == T0
    assert out[13].source == "web_schedule" and out[13].extracted_at == T0
    # New rows follow the largest stored id in arrival order.
    assert (out[14].fixture_id, out[15].fixture_id) == (3, 4)
    assert out[14].home_xg is None and out[14].status == "FT"

    outcomes = sorted(r.outcome for r in merge.outcomes.collect())
    assert outcomes == ["inserted", "inserted", "unchanged", "updated"]
    assert sorted(r.league_id for r in merge.touched.collect()) == [7]

    # Merging the same records into the merged log changes nothing.
    again = ingest.merge_records(merge.log, recs, ingest.API_KEY, ingest.API_FIELDS)
    assert sorted(again.log.collect()) == sorted(merge.log.collect())
    assert {r.outcome for r in again.outcomes.collect()} == {"unchanged"}


def test_page_merge_keeps_fields_pages_do_not_supply(spark):
    d1 = datetime(2020, 9, 1)
    log = _log(spark, [dict(match_id=1, fixture_id=99, date=d1, home_team="Xa", away_team="Yb", **_stored())])
    rec = _record(None, "Xa", "Yb", d1, 3, 3, datetime(2021, 1, 1), source="web_schedule", status=None)
    merge = ingest.merge_records(log, _records(spark, [rec]), ingest.PAGE_KEY, ingest.PAGE_FIELDS)
    row = merge.log.collect()[0]
    assert (row.fixture_id, row.status, row.source, row.home_goals) == (99, "FT", "web_schedule", 3)
    assert row.home_xg == 1.5


def _payloads(spark, bodies):
    rows = [(i + 1, 7, 2020, datetime(2021, 1, i + 1), status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FIXTURE_PAYLOADS)


def _fixture(fid, ts, status, home="Xa", away="Yb", hg=1, ag=0, stage="Group B", **extra):
    f = {"fixture_id": fid, "timestamp": ts, "status": status,
         "homeTeam": {"team_name": home, "team_id": 1}, "awayTeam": {"team_name": away, "team_id": 2},
         "goals": {"home": hg, "away": ag}, "league": {"stage": stage}}
    f.update(extra)
    return f


def test_payload_quarantine_reasons(spark):
    bodies = [
        (200, json.dumps({"fixtures": [_fixture(1, 1600000000, "FT")]})),
        (429, json.dumps({"errors": {"rateLimit": "Too many requests"}})),
        (200, '{"fixtures": [{"fixture_id": 1'),
        (200, json.dumps({"get": "fixtures", "results": 0})),
        (200, json.dumps({"fixtures": []})),
        (200, json.dumps({"fixtures": "none"})),
        (200, "[1, 2]"),
    ]
    bad = {r.payload_id: r.reason for r in ingest.quarantine_payloads(_payloads(spark, bodies)).collect()}
    assert bad == {2: "http_error", 3: "unparsable", 4: "no_fixtures", 6: "no_fixtures", 7: "unparsable"}


def test_api_records_keep_finished_fixtures_with_their_fields(spark):
    fixtures = [
        _fixture(1, 1600000000, "ft"),
        _fixture(2, 0, "Finished", hg=None, ag=None),
        _fixture(3, 1600000000, "AET"),
        _fixture(4, 1600000000, "NS", hg=None, ag=None),
        {"fixture_id": 5, "timestamp": None, "status": "FINISHED", "homeTeam": None, "goals": {"home": 2, "away": 2}},
    ]
    payloads = _payloads(spark, [(200, json.dumps({"fixtures": fixtures}))])
    recs = ingest.api_records(ingest.payload_fixtures(payloads), ingest.run_time(T))
    got = {r.fixture_id: r for r in recs.collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[1].status == "FT" and got[1].date == datetime(2020, 9, 13, 12, 26, 40)
    assert got[1].result == "H" and got[1].season == "2020-2021" and got[1].source == "feed_api"
    assert got[2].date is None and got[2].result is None
    assert got[5].home_team is None and got[5].away_team is None and got[5].stage is None
    assert got[5].result == "D"


PAGE = """<html><body>
<table><thead><tr><th>Date</th><th>Round</th><th>Home</th><th>Score</th><th>Away</th></tr></thead>
<tbody>
<tr><th scope="row">2021-08-14</th><td>Group C</td><td class="home"><a href="/t/1">Real  <b>Nord</b></a> </td><td> <b>2&ndash;1</b></td><td>
  <a href="/t/2">Bl&aacute; &amp; Hvit</a></td></tr>
<tr><td class="spacer"></td></tr>
<tr><td>2021-08-15</td><td>Xa</td><td>Yb</td></tr>
<tr><td>Sat</td><td>2021-08-21</td><td>Quarter-finals</td><td>Ost</td><td>(4) 1–1 (3)</td><td>Vest</td></tr>
<tr><td>14/08/2021</td><td>Final</td><td>Ost</td><td>3-0</td><td>Vest</td></tr>
<tr><td>TBD</td><td>Semifinals</td><td>Ost</td><td></td><td>Vest</td></tr>
</tbody></table>
<table><tr><td>no</td><td>body</td><td>here</td><td>at</td><td>all</td></tr></table>
</body></html>"""


def test_page_records_apply_the_cell_rules(spark):
    pages = spark.createDataFrame(
        [(1, 1003, 2021, "https://example.org/p", datetime(2022, 1, 1), PAGE)], schemas.SCHEDULE_PAGES
    )
    recs = ingest.page_records(ingest.schedule_rows(pages), ingest.run_time(T)).orderBy("_order").collect()
    assert len(recs) == 4  # rows of fewer than 5 cells are dropped
    first, shootout, slash, empty = recs
    assert (first.home_team, first.away_team, first.home_goals, first.away_goals) == ("RealNord", "Blá & Hvit", 2, 1)
    assert first.date == datetime(2021, 8, 14) and first.stage == "Group C" and first.result == "H"
    assert first.season == "2021-2022" and first.source == "web_schedule" and first.league_id == 1003
    # The date in cell 1 holds a dash and a digit, so it is taken as the score:
    # no home team, and its first two parts become the goals.
    assert (shootout.home_team, shootout.away_team) == (None, "Quarter-finals")
    assert (shootout.home_goals, shootout.away_goals, shootout.result) == (2021, 8, "H")
    assert shootout.date is None and shootout.stage is None
    assert (slash.home_team, slash.away_team, slash.home_goals, slash.away_goals) == ("Ost", "Vest", 3, 0)
    assert slash.date is None and slash.stage == "Final"
    assert (empty.home_team, empty.away_team, empty.home_goals, empty.result) == ("Ost", "Vest", None, None)
    assert empty.stage == "Semifinals"


def test_league_lookup_takes_the_first_catalogue_match(spark):
    leagues = spark.createDataFrame(
        [(3, 0, "Continental Super Cup", None, "Cup"), (5, 1, "Continental Champions Cup Qualifying", None, "Cup"),
         (7, 2, "Continental Champions Cup", None, "Cup"), (9, 1, "champions cup u19 ", None, "Cup"),
         (12, 7, "Côte Brune Super Cup", "X", "Cup")],
        schemas.LEAGUES,
    )
    aliases = spark.createDataFrame(
        [(1, "main", "Champions Cup"), (2, "main", "CHAMPIONS CUP"), (3, "accent", "côte brune"),
         (4, "none", "Galactic Trophy"), (5, "spaced", "u19 ")],
        schemas.LEAGUE_ALIASES,
    )
    got = {r.target: (r.league_id, r.name) for r in ingest.resolve_league_targets(leagues, aliases).collect()}
    assert got["main"] == (5, "Continental Champions Cup Qualifying")
    assert got["accent"] == (12, "Côte Brune Super Cup")
    assert got["none"] == (None, None)
    assert got["spaced"] == (9, "champions cup u19 ")


def _linked(odd_dir, folder, match_log):
    """A table folder with every odd table but the match log, which is ``match_log``."""
    import os
    from pathlib import Path

    Path(folder).mkdir(parents=True, exist_ok=True)
    for t in ["fixture_payloads", "schedule_pages", "knockout_ties", "odds_documents", "leagues", "league_aliases"]:
        os.symlink(f"{odd_dir}/{t}.parquet", f"{folder}/{t}.parquet")
    os.symlink(match_log, f"{folder}/match_log.parquet")
    return folder


def test_merging_leaves_the_rest_of_a_large_log_in_place(spark):
    stored = [_stored(match_id=i, fixture_id=i, date=T0, home_team=f"H{i}", away_team=None) for i in range(1, 200)]
    records = _records(spark, [_record(5, "H5", None, T0, 3, 3, T0), _record(900, "H5", "New", None, 1, 0, T0)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the records were many
    try:
        log = _log(spark, stored)
        merge = ingest.merge_into_log(log, records, ingest.API_KEY, ingest.API_FIELDS)
        small, others = ingest.split_log(log, [(records, ingest.API_KEY)])
        plan = others._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert 5 in {r.match_id for r in small.collect()} and small.count() < 5
        assert small.count() + others.count() == len(stored)
        rows = {r.match_id: r for r in merge.log.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(rows) == list(range(1, 201))
    assert (rows[5].home_goals, rows[5].result, rows[200].away_team) == (3, "D", "New")
    assert all(rows[i].extracted_at == T0 for i in rows if i not in (5, 200))


def test_dates_do_not_depend_on_the_session_zone(spark):
    # A zone whose clocks jump at midnight, so a midnight read in it would move.
    payloads = _payloads(spark, [(200, json.dumps({"fixtures": [_fixture(1, 1630800000, "FT")]}))])
    page = PAGE.replace("2021-08-14", "2021-09-05")
    pages = spark.createDataFrame([(1, 1003, 2021, "https://example.org/p", datetime(2022, 1, 1), page)], schemas.SCHEDULE_PAGES)

    def dates():
        api = [r.date for r in ingest.api_records(ingest.payload_fixtures(payloads), ingest.run_time(T)).collect()]
        web = [r.date for r in ingest.page_records(ingest.schedule_rows(pages), ingest.run_time(T)).collect()]
        return api, web

    utc = dates()
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        assert dates() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc[0] == [datetime(2021, 9, 5, 0, 0)] and datetime(2021, 9, 5) in utc[1]


def test_score_corrections_follow_the_latest_finished_record(spark):
    bodies = [
        (200, json.dumps({"fixtures": [_fixture(1, 1, "FT", hg=9, ag=9), _fixture(2, 1, "FT", hg=0, ag=2)]})),
        (200, json.dumps({"fixtures": [_fixture(1, 1, "finished", hg=2, ag=1), _fixture(3, 1, "NS", hg=None, ag=None)]})),
        (200, json.dumps({"fixtures": [_fixture(4, 1, "FT", hg=1, ag=None), _fixture(5, 1, "FT", hg=1, ag=1)]})),
    ]
    stored = [(10, 1, 1, 0), (11, 1, 2, 1), (12, 2, 2, 0), (13, 3, 1, 1), (14, 4, 0, 0), (15, 5, None, 1), (16, None, 0, 0)]
    log = spark.createDataFrame([(*r, 7) for r in stored], "match_id long, fixture_id long, home_goals int, away_goals int, league_id long")
    rows = ingest.score_corrections(log, ingest.payload_fixtures(_payloads(spark, bodies))).collect()
    got = {r.match_id: (r.stored_home, r.stored_away, r.feed_home, r.feed_away, r.result_changed) for r in rows}
    assert got == {10: (1, 0, 2, 1, False), 12: (2, 0, 0, 2, True), 15: (None, 1, 1, 1, True)}


def test_page_dates_in_declared_formats(spark):
    from pitchside.operators.ingest import page_dates, schedule_rows

    def row(*cells):
        return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"

    rest = ("Xa", "1-0", "Yb")
    rows = [
        row("Sat", "03/02/2020", *rest), row("spacer"), row("31/02/2020", "", *rest), row("2020-02-29", "01/01/2020", *rest),
        row("1/2/2020", "x", *rest), row("TBD", "", *rest), row("+12020-01-01", "", *rest),
    ]
    html = f"<table><tr><td>no body</td></tr></table><table><tbody>{''.join(rows)}</tbody></table>"
    pages = spark.createDataFrame(
        [(4, 7, 2019, datetime(2020, 1, 1), html)],
        "page_id long, league_id long, season_year int, fetched_at timestamp_ntz, html string",
    )
    got = sorted(map(tuple, page_dates(schedule_rows(pages), ("yyyy-MM-dd", "dd/MM/yyyy")).collect()))
    assert [r[:2] for r in got] == [(4, 1)] * 6
    assert [(r[2], r[3], str(r[4]), r[5]) for r in got] == [
        (0, "03/02/2020", "2020-02-03", "dd/MM/yyyy"), (2, "31/02/2020", "None", None), (3, "2020-02-29", "2020-02-29", "yyyy-MM-dd"),
        (4, "1/2/2020", "None", None), (5, "TBD", "None", None), (6, "+12020-01-01", "None", None),
    ]
