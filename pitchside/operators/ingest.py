"""Ingestion: landed API payloads and HTML pages into the merged match log.

The flow for either source is the same set-based plan:

1. turn landed rows into match-shaped *records* with an arrival order;
2. keep the last record per merge key (a window ``row_number`` that Spark
   runs as a per-partition group limit before the shuffle);
3. join the stored log to those winners on the merge key, with nulls
   matching nulls (``eqNullSafe`` stays an equi-join, so Spark hashes or
   sorts on it instead of comparing all pairs);
4. stored rows with a winner take its fields unless nothing but the storage
   time would change; winners with no stored row become new rows with fresh
   ids after the largest stored id.

The result is the whole new log, returned for the caller to write as a new
snapshot: Parquet has no in-place merge, and a job must never overwrite the
path it reads.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.functions.columns import epoch_to_timestamp, fitted_date, json_object, match_result, season_label
from pitchside.session import checkpoint_root
from pitchside.sources.pages import extract_rows
from pitchside.sources.sinks import with_position
from pitchside.sources.tables import spread

# Statuses of a finished fixture, after upper-casing.
FINISHED_STATUSES = ["FT", "FINISHED"]
# League ingested unless another is asked for: the main continental cup.
DEFAULT_LEAGUE = 7
# Start years ingested unless others are asked for.
DEFAULT_YEARS = list(range(2015, 2024))
# Merge keys of the two sources.
API_KEY = ["fixture_id", "home_team", "away_team", "date"]
PAGE_KEY = ["season", "date", "home_team", "away_team"]
# Fields each source supplies; every other stored field survives an update.
API_FIELDS = [
    "fixture_id", "season", "date", "home_team", "away_team", "home_goals",
    "away_goals", "result", "stage", "status", "source",
]
PAGE_FIELDS = [
    "season", "date", "home_team", "away_team", "home_goals", "away_goals",
    "result", "stage", "source",
]
# Bits of the map that tells which stored rows a merge may change; 4 MB.
KEY_BITS = 1 << 25
API_SOURCE = "feed_api"
PAGE_SOURCE = "web_schedule"
# Keywords that mark a cell as the stage of a page row (case-sensitive).
STAGE_KEYWORDS = ["Group", "Qualifying", "Round of 16", "Quarterfinals", "Semifinals", "Final"]
# Quarantine reasons, in the order they are checked.
HTTP_ERROR, UNPARSABLE, NO_FIXTURES = "http_error", "unparsable", "no_fixtures"


def run_time(value: datetime | str | None = None) -> Column:
    """The run time T as a zone-less timestamp literal; now (to the second) if not given."""
    if value is None:
        value = datetime.utcnow().replace(microsecond=0)
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


# ---------------------------------------------------------------- leagues


def _cut(text: Column, length: int):
    """A function of a start position giving the ``length`` characters of ``text`` from it."""
    return lambda start: F.substring(text, start, F.lit(length))


def resolve_league_targets(leagues: DataFrame, aliases: DataFrame) -> DataFrame:
    """For every alias target, the catalogue league whose name first contains an alias.

    A name matches when it contains an alias as a substring after both are
    upper-cased (no trimming). The first match is the lowest ``list_pos``,
    then the lowest ``league_id``; targets without a match get nulls.

    The containment test is run as an equi-join: each name is cut into its
    substrings of the lengths that aliases have, and those are joined to
    the aliases. The work grows linearly with the catalogue, and Spark is
    free to broadcast or shuffle either side by its measured size; no pair of
    rows is compared outside a key match.
    """
    terms = aliases.select("target", F.upper("alias").alias("_alias")).filter(
        F.length("_alias") > 0
    ).distinct()
    lengths = sorted(r[0] for r in terms.select(F.length("_alias")).distinct().collect())
    targets = aliases.select("target").distinct()
    if lengths:
        name = F.upper("name")
        pieces = F.flatten(
            F.array(
                *[
                    F.transform(
                        F.sequence(F.lit(1), F.greatest(F.length(name) - F.lit(n - 1), F.lit(1))),
                        _cut(name, n),
                    )
                    for n in lengths
                ]
            )
        )
        cut = leagues.select(
            "league_id", "list_pos", "name", F.explode(F.array_distinct(pieces)).alias("_alias")
        )
        hits = cut.join(terms, "_alias")
    else:
        hits = leagues.select("league_id", "list_pos", "name").withColumn(
            "target", F.lit(None).cast("string")
        ).limit(0)
    first = hits.groupBy("target").agg(
        F.min_by(F.struct("league_id", "name"), F.struct("list_pos", "league_id")).alias("m")
    )
    return targets.join(first, "target", "left").select(
        "target", F.col("m.league_id").alias("league_id"), F.col("m.name").alias("name")
    )


# ---------------------------------------------------------------- payloads


def _fixture_texts(value: Column) -> Column:
    """The elements of a body's ``fixtures`` array, each as JSON text; null without such an array."""
    return F.from_json(value, "fixtures array<string>")["fixtures"]


def body_fixtures(value: Column) -> Column:
    """The fixture objects of a JSON object with their 0-based places; elements that aren't objects are left out.

    Each element is read by itself, so a faulty one doesn't cost the others.
    Strings lose their quotes on the way; where one may begin like an object,
    the elements' types tell them apart. ``value`` is best a column of its own:
    nothing is read from it per element, but several times per body.
    """
    placed = F.transform(_fixture_texts(value), lambda text, pos: F.struct(pos.alias("pos"), text.alias("text")))
    types = F.transform(F.from_json(value, "fixtures array<variant>")["fixtures"], F.schema_of_variant)
    types = F.coalesce(F.when(value.contains('"{'), types), F.array().cast("array<string>"))
    typed = F.zip_with(placed, types, lambda x, kind: F.struct(x["pos"], x["text"], kind.alias("kind")))
    objects = F.filter(typed, lambda x: x["text"].startswith("{") & ~x["kind"].eqNullSafe(F.lit("STRING")))
    return F.transform(objects, lambda x: F.struct(x["pos"], F.from_json(x["text"], schemas.FIXTURE).alias("f")))


def payload_problem(http_status: Column, body: Column) -> Column:
    """Why a payload cannot yield fixtures, or null if it can.

    ``http_error`` for a status other than 200; ``unparsable`` if the body is
    not one valid JSON object; ``no_fixtures`` if it has no ``fixtures``
    array. An empty array is fine.
    """
    value = json_object(body)
    has_array = _fixture_texts(value).isNotNull()
    return (
        F.when(http_status.isNull() | (http_status != 200), F.lit(HTTP_ERROR))
        .when(value.isNull(), F.lit(UNPARSABLE))
        .when(~has_array, F.lit(NO_FIXTURES))
    )


def quarantine_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot yield fixtures, with the first reason that applies."""
    return (
        payloads.select(
            "payload_id", "league_id", "season_year", "http_status",
            payload_problem(F.col("http_status"), F.col("body")).alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def payload_fixtures(payloads: DataFrame) -> DataFrame:
    """Every fixture object of every usable payload, with its position.

    Quarantined payloads give no rows. ``pos`` is the fixture's 0-based place in its array, so
    ``(fetched_at, payload_id, pos)`` is the arrival order of records.
    """
    # The checked body is a column of its own, so that it is read once; a payload without fixtures gives no rows.
    checked = spread(payloads, "payload_id").select(
        "payload_id", "league_id", "season_year", "fetched_at",
        F.when(F.col("http_status") == 200, json_object(F.col("body"))).alias("value"),
    )
    return checked.select(*checked.columns[:-1], F.inline(body_fixtures(F.col("value"))))


def api_records(fixtures: DataFrame, extracted_at: Column) -> DataFrame:
    """Finished fixtures as match records.

    Status is upper-cased and must be ``FT`` or ``FINISHED``. The date comes
    from epoch seconds in UTC (null if absent, 0 or invalid); teams and goals
    are as given, with absent or null objects giving nulls.
    """
    status = F.upper(F.col("f.status"))
    hg, ag = F.col("f.goals.home"), F.col("f.goals.away")
    return fixtures.filter(status.isin(*FINISHED_STATUSES)).select(
        "league_id",
        F.col("f.fixture_id").alias("fixture_id"),
        season_label(F.col("season_year")).alias("season"),
        epoch_to_timestamp(F.col("f.timestamp")).alias("date"),
        F.col("f.homeTeam.team_name").alias("home_team"),
        F.col("f.awayTeam.team_name").alias("away_team"),
        hg.alias("home_goals"),
        ag.alias("away_goals"),
        match_result(hg, ag).alias("result"),
        F.col("f.league.stage").alias("stage"),
        status.alias("status"),
        F.lit(API_SOURCE).alias("source"),
        extracted_at.alias("extracted_at"),
        F.struct(
            F.col("fetched_at"), F.col("payload_id").alias("id"), F.col("pos").cast("long").alias("pos")
        ).alias("_order"),
    )


# ---------------------------------------------------------------- pages


def _has_score(c: Column) -> Column:
    return (F.instr(c, "–") > 0) | (F.instr(c, "-") > 0)


def _has_stage_keyword(c: Column) -> Column:
    hits = [F.instr(c, word) > 0 for word in STAGE_KEYWORDS]
    return reduce(lambda a, b: a | b, hits)


def split_score(score: Column) -> tuple[Column, Column]:
    """Goals from a score cell: split on an en dash if present, else a hyphen.

    Both goals are null unless the first two parts both parse as integers.
    """
    parts = F.when(F.instr(score, "–") > 0, F.split(score, "–")).otherwise(F.split(score, "-"))
    h = F.trim(F.get(parts, 0)).try_cast("int")
    a = F.trim(F.get(parts, 1)).try_cast("int")
    both = h.isNotNull() & a.isNotNull()
    return F.when(both, h), F.when(both, a)


def page_records(rows: DataFrame, extracted_at: Column) -> DataFrame:
    """Match records from the cell texts of page rows.

    Rows of fewer than 5 cells are dropped. The score is the first cell after
    cell 0 that holds a dash (en dash or hyphen) and a digit, with the teams
    beside it (no home team if it is cell 1); without one, cells 3, 2 and 4
    are score, home and away. The date is cell 0 read as ``yyyy-MM-dd``. The
    stage is the whole text of the first cell holding a stage keyword.
    """
    cells = F.col("cells")
    n = F.size(cells)
    flags = F.transform(
        cells, lambda c, i: (i > 0) & _has_score(c) & c.rlike("[0-9]")
    )
    p = F.array_position(flags, True)  # 1-based; 0 when none
    found = p > 0
    score = F.when(found, F.get(cells, (p - 1).cast("int"))).otherwise(F.get(cells, 3))
    home = F.when(found, F.when(p > 2, F.get(cells, (p - 2).cast("int")))).otherwise(F.get(cells, 2))
    away = F.when(found, F.when(p < n, F.get(cells, p.cast("int")))).otherwise(F.get(cells, 4))
    hg, ag = split_score(score)
    stage = F.get(F.filter(cells, _has_stage_keyword), 0)
    return rows.filter(n >= 5).select(
        "league_id",
        F.lit(None).cast("long").alias("fixture_id"),
        season_label(F.col("season_year")).alias("season"),
        F.try_to_date(F.get(cells, 0), "yyyy-MM-dd").cast("timestamp_ntz").alias("date"),
        home.alias("home_team"),
        away.alias("away_team"),
        hg.alias("home_goals"),
        ag.alias("away_goals"),
        match_result(hg, ag).alias("result"),
        stage.alias("stage"),
        F.lit(None).cast("string").alias("status"),
        F.lit(PAGE_SOURCE).alias("source"),
        extracted_at.alias("extracted_at"),
        F.struct(
            F.col("fetched_at"),
            F.col("page_id").alias("id"),
            (F.col("table_no").cast("long") * F.lit(1 << 32) + F.col("row_no")).alias("pos"),
        ).alias("_order"),
    )


def schedule_rows(pages: DataFrame) -> DataFrame:
    """Cell texts of every row of the first ``tbody`` of every table of every page.

    Parsing is the costly per-page step, so the pages are first spread over
    the cluster's cores.
    """
    chosen = pages.select("page_id", "league_id", "season_year", "fetched_at", "html")
    return extract_rows(spread(chosen, "page_id"))


def page_dates(rows: DataFrame, formats: list[str] | tuple[str, ...]) -> DataFrame:
    """The date of each page row in any of ``formats``, with the format that fitted.

    Rows of fewer than 5 cells are dropped. ``date_text`` is the first cell
    that fits a format or, where none does, cell 0 without a date.
    """
    readings = F.transform("cells", lambda c: F.struct(c.alias("text"), fitted_date(c, formats).alias("fitted")))
    found = F.get(F.filter(readings, lambda r: r["fitted"].isNotNull()), 0)
    kept = rows.filter(F.size("cells") >= 5).withColumn("found", found)
    return kept.select(
        "page_id", "table_no", "row_no",
        F.coalesce("found.text", F.get("cells", 0)).alias("date_text"),
        "found.fitted.date", "found.fitted.format",
    )


# ---------------------------------------------------------------- merge


@dataclass
class Merge:
    """A merged log and what the merge did.

    ``log`` is the whole new log. ``outcomes`` has one row per distinct key of
    the merged records: ``season``, ``source`` and ``outcome`` (``inserted``,
    ``updated`` or ``unchanged``). ``touched`` lists the distinct
    ``league_id`` of rows the merge changed or added. ``next_id`` is the
    first storage id free after the merge. ``winners`` are the records that
    won their keys, checkpointed.
    """

    log: DataFrame
    outcomes: DataFrame
    touched: DataFrame
    next_id: int
    winners: DataFrame


def latest_per_key(records: DataFrame, key: list[str]) -> DataFrame:
    """The last record of each key in arrival order; nulls in the key match."""
    w = Window.partitionBy(*key).orderBy(F.col("_order").desc())
    return records.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _same(left: str, right: str, fields: list[str]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}"))
    return cond


def merge_records(
    log: DataFrame,
    records: DataFrame,
    key: list[str],
    fields: list[str],
    next_id: int | None = None,
) -> Merge:
    """Merge match records into the stored log.

    The last record per ``key`` wins. Every stored row with that key takes
    the record's ``fields`` and storage time, keeping its ``match_id``,
    ``league_id`` and the fields the source does not supply, unless all its
    ``fields`` already equal the record's, in which case it is left
    untouched. A record with no stored row becomes a new row whose
    ``match_id`` counts on from ``next_id`` (by default one past the largest
    stored id) in arrival order.

    The winning records are a landed batch, small next to the log: they are
    checkpointed once, so parsing never runs twice, and Spark can broadcast
    them by their measured size. The log itself is read twice, by two
    joins on the key: one produces the new log, the other the small table
    of keys that found stored rows, from which new rows, outcomes and
    touched leagues are derived without touching the log again.
    """
    checkpoint_root(records.sparkSession)
    winners = latest_per_key(records, key).checkpoint(eager=True).alias("r")
    stored = log.alias("s")
    on = [F.col(f"s.{k}").eqNullSafe(F.col(f"r.{k}")) for k in key]
    if next_id is None:
        next_id = next_match_id(log)

    joined = stored.join(winners, on, "left")
    change = F.col("r._order").isNotNull() & ~_same("s", "r", fields)
    columns = []
    for name in schemas.MATCH_COLUMNS:
        if name in fields or name == "extracted_at":
            columns.append(F.when(change, F.col(f"r.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
        else:
            columns.append(F.col(f"s.{name}").alias(name))
    kept = joined.select(*columns)

    # Keys that found stored rows: one row per key, with whether any row changes.
    found = (
        stored.join(winners, on, "inner")
        .groupBy(*[F.col(f"r.{k}").alias(k) for k in key])
        .agg(
            F.count_if(~_same("s", "r", fields)).alias("_changed"),
            F.collect_set(F.when(~_same("s", "r", fields), F.col("s.league_id"))).alias("_leagues"),
        )
        .checkpoint(eager=True)
        .alias("k")
    )
    on_found = [F.col(f"r.{k}").eqNullSafe(F.col(f"k.{k}")) for k in key]
    per_key = winners.join(found, on_found, "left")

    fresh = per_key.filter(F.col("k._changed").isNull()).select("r.*")
    numbered = with_position(fresh, [F.col("_order")], "_position")
    n_fresh = numbered.count()
    added = numbered.select(
        *[
            (F.lit(next_id - 1) + F.col("_position")).alias("match_id")
            if name == "match_id"
            else (F.col(name) if name in fields or name in ("league_id", "extracted_at")
                  else F.lit(None).cast(schemas.MATCH_LOG[name].dataType).alias(name))
            for name in schemas.MATCH_COLUMNS
        ]
    )
    new_log = kept.unionByName(added)

    outcomes = per_key.select(
        F.col("r.season").alias("season"),
        F.col("r.source").alias("source"),
        F.when(F.col("k._changed").isNull(), F.lit("inserted"))
        .when(F.col("k._changed") > 0, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
        .alias("outcome"),
    )
    touched = (
        found.select(F.explode("_leagues").alias("league_id"))
        .unionByName(fresh.select("league_id"))
        .distinct()
    )
    return Merge(new_log, outcomes, touched, next_id + n_fresh, winners.drop("_order"))


def split_log(log: DataFrame, sources: list[tuple[DataFrame, list[str]]]) -> tuple[DataFrame, DataFrame]:
    """The stored rows that any of the sources' records may change, and all others.

    ``sources`` are pairs of records and their merge key. Every key sets one
    bit of a bitmap, whose size doesn't grow with the records, so each task can
    hold it and the log is never shuffled. A few rows that share a bit with
    another key come along; merging the records into these rows decides.
    """
    flagged, may_change = log, F.lit(False)
    for i, (records, key) in enumerate(sources):
        place = F.pmod(F.xxhash64(*key), F.lit(KEY_BITS))
        word, bit = F.shiftright(place, 6).alias(f"_word{i}"), F.expr("shiftleft(1L, cast(_place & 63 AS int))")
        words = records.select(word, place.alias("_place")).groupBy(f"_word{i}").agg(F.bit_or(bit).alias(f"_bits{i}"))
        flagged = flagged.withColumn("_place", place).withColumns({f"_word{i}": word, f"_bit{i}": bit})
        flagged = flagged.join(F.broadcast(words), f"_word{i}", "left")
        may_change |= F.coalesce(F.col(f"_bits{i}").bitwiseAND(F.col(f"_bit{i}")) != 0, F.lit(False))
    return tuple(flagged.filter(rows).select(*log.columns) for rows in (may_change, ~may_change))


def merge_into_log(
    log: DataFrame, records: DataFrame, key: list[str], fields: list[str]
) -> Merge:
    """:func:`merge_records` for a large stored log: only the rows that the records may change are joined with them."""
    checkpoint_root(log.sparkSession)
    winners = latest_per_key(records, key).checkpoint()
    small, others = split_log(log, [(winners, key)])
    merge = merge_records(small.checkpoint(), winners, key, fields, next_match_id(log))
    return replace(merge, log=others.unionByName(merge.log))


def next_match_id(log: DataFrame) -> int:
    """The first storage id after the largest stored one."""
    return log.agg(F.coalesce(F.max("match_id"), F.lit(0))).first()[0] + 1


def outcome_counts(outcomes: DataFrame, by: list[str]) -> DataFrame:
    """Inserted, updated and unchanged keys per ``by``."""
    return outcomes.groupBy(*by).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("inserted", "updated", "unchanged")]
    )


# ---------------------------------------------------------------- whole flows


def target_league(leagues: DataFrame, aliases: DataFrame, target: str, league_id: int | None) -> DataFrame:
    """The league to ingest, as a table of one ``league_id``: the given one, or what ``target``'s aliases find first.

    It is empty if no alias finds a league.
    """
    if league_id is not None:
        return leagues.sparkSession.createDataFrame([(league_id,)], "league_id long")
    found = resolve_league_targets(leagues, aliases.filter(F.col("target") == target))
    return found.filter(F.col("league_id").isNotNull()).select("league_id")


def select_league_payloads(payloads: DataFrame, league: DataFrame, years: list[int]) -> DataFrame:
    """Payloads of the one league in ``league``, for the start ``years``.

    The league is joined, not collected, so the payload scan keeps its
    pushed-down year filter.
    """
    chosen = payloads.filter(F.col("season_year").isin(*years))
    return chosen.join(F.broadcast(league), "league_id", "left_semi")


def merge_api_payloads(log: DataFrame, payloads: DataFrame, extracted_at: Column) -> tuple[Merge, DataFrame]:
    """Merge finished fixtures of ``payloads`` into ``log``; also returns all fixture rows."""
    fixtures = payload_fixtures(payloads)
    records = api_records(fixtures, extracted_at)
    return merge_into_log(log, records, API_KEY, API_FIELDS), fixtures


def merge_schedule_pages(log: DataFrame, pages: DataFrame, extracted_at: Column) -> tuple[Merge, DataFrame]:
    """Merge match rows of ``pages`` into ``log``; also returns the kept page rows."""
    # Kept, so that pages are parsed once and not again to count their rows.
    checkpoint_root(log.sparkSession)
    records = page_records(schedule_rows(pages), extracted_at).checkpoint()
    return merge_into_log(log, records, PAGE_KEY, PAGE_FIELDS), records


def merge_both(
    log: DataFrame, payloads: DataFrame, pages: DataFrame, extracted_at: Column
) -> tuple[DataFrame, Merge, Merge]:
    """Merge finished fixtures, then page rows, into ``log``; returns the new log and both merges.

    Only the stored rows that either source may change are merged, in a small
    table of their own, where pages meet what the fixtures made of them. The
    log is read once to find those rows and once more for all others.
    """
    checkpoint_root(log.sparkSession)
    fixtures = latest_per_key(api_records(payload_fixtures(payloads), extracted_at), API_KEY).checkpoint()
    rows = latest_per_key(page_records(schedule_rows(pages), extracted_at), PAGE_KEY).checkpoint()
    small, others = split_log(log, [(fixtures, API_KEY), (rows, PAGE_KEY)])
    api = merge_records(small.checkpoint(), fixtures, API_KEY, API_FIELDS, next_match_id(log))
    page = merge_records(api.log, rows, PAGE_KEY, PAGE_FIELDS, api.next_id)
    return others.unionByName(page.log), api, page


# ---------------------------------------------------------------- audit


def score_corrections(log: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Stored matches whose score the latest record of their fixture corrects, with both scores.

    Of each fixture only the record of latest fetch, payload and position
    counts, and only if it is finished and has both goals. A stored score that
    is missing is corrected too.
    """
    newest = F.struct("fetched_at", "payload_id", "pos")
    latest = fixtures.groupBy(F.col("f.fixture_id").alias("fixture_id")).agg(F.max_by("f", newest).alias("f"))
    feed = latest.filter(F.upper("f.status").isin(*FINISHED_STATUSES)).select(
        "fixture_id", F.col("f.goals.home").alias("feed_home"), F.col("f.goals.away").alias("feed_away")
    )
    stored_home, stored_away = F.col("home_goals"), F.col("away_goals")
    same = stored_home.eqNullSafe(F.col("feed_home")) & stored_away.eqNullSafe(F.col("feed_away"))
    outcome = match_result(stored_home, stored_away)
    return (
        log.join(feed.dropna(), "fixture_id")
        .filter(~same)
        .select(
            "match_id", "league_id", "fixture_id",
            stored_home.alias("stored_home"), stored_away.alias("stored_away"), "feed_home", "feed_away",
            (~outcome.eqNullSafe(match_result(F.col("feed_home"), F.col("feed_away")))).alias("result_changed"),
        )
    )
