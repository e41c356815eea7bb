"""Reports over stage-odds documents.

A document holds, for one league, five maps from club to share of brackets
(champion, runner-up, finalist, semifinalist, quarterfinalist). Documents
are parsed with a declared schema, exploded once into a long table
``(doc_id, league_id, team, stage shares...)`` and every report is an
aggregate or window keyed by ``doc_id`` over that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside import schemas
from pitchside.functions.columns import format_percent, json_numbers, json_object

# Stage name -> key of its share map in the document.
SHARE_MAPS = {
    "champion": "champions",
    "runner_up": "runners_up",
    "finalist": "finalists",
    "semifinalist": "semifinalists",
}
STAGES = ["champion", "runner_up", "finalist", "semifinalist", "quarterfinalist"]
SHARE_COLUMNS = [f"p_{s}" for s in STAGES]


def parse_documents(documents: DataFrame) -> DataFrame:
    """Each document's share maps as numbers, and the clubs of its count maps.

    A body that is not exactly one JSON object gives no row. Every map is read
    by itself, so a faulty one doesn't cost the others. A share that is not a
    number is 0. The quarter-final map is the first present of the three keys
    it appears under.
    """
    fields = ", ".join(f"{name} string" for name in ["num_simulations", *schemas.STAGE_MAPS, "probabilities"])
    keys = [*SHARE_MAPS.values(), *schemas.QUARTER_KEYS]
    value = json_object(F.col("body"))
    parsed = documents.filter(value.startswith("{")).select("doc_id", "league_id", F.from_json(value, fields).alias("d"))
    shares = parsed.withColumn("p", F.from_json("d.probabilities", ", ".join(f"{k} string" for k in keys)))
    counted = [F.map_keys(F.from_json(F.col(f"d.{m}"), "map<string,string>")) for m in schemas.STAGE_MAPS]
    return shares.select(
        "doc_id",
        "league_id",
        F.col("d.num_simulations").try_cast("long").alias("num_simulations"),
        *[json_numbers(F.col(f"p.{k}")).alias(s) for s, k in SHARE_MAPS.items()],
        F.coalesce(*[json_numbers(F.col(f"p.{k}")) for k in schemas.QUARTER_KEYS]).alias("quarterfinalist"),
        F.array_distinct(F.flatten(F.array_compact(F.array(*counted)))).alias("count_keys"),
    )


def team_shares(documents: DataFrame) -> DataFrame:
    """One row per document and club found in any of its maps, with all five shares.

    A club absent from a map, or a share that is not a number, has share 0.
    """
    parsed = parse_documents(documents)
    empty = F.create_map().cast("map<string,double>")
    keys = F.array_distinct(
        F.flatten(
            F.array(*[F.map_keys(F.coalesce(F.col(s), empty)) for s in STAGES], F.col("count_keys"))
        )
    )
    exploded = parsed.select("*", F.explode(keys).alias("team"))
    return exploded.select(
        "doc_id",
        "league_id",
        "team",
        *[F.coalesce(F.col(s)[F.col("team")], F.lit(0.0)).alias(f"p_{s}") for s in STAGES],
        *[
            F.coalesce(F.array_contains(F.map_keys(F.col(s)), F.col("team")), F.lit(False)).alias(
                f"in_{s}"
            )
            for s in STAGES
        ],
    )


def _title_shares() -> Column:
    """Title shares of a parsed document as numbers, 0 where not a number."""
    empty = F.create_map().cast("map<string,double>")
    return F.map_values(F.coalesce(F.col("champion"), empty))


def concentration_hhi(parsed: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of title odds per document; 0 for an empty map.

    Computed inside each document row by a higher-order function over its
    map: no explode and no shuffle.
    """
    return parsed.select("doc_id", "league_id", _hhi())


def _hhi() -> Column:
    return F.aggregate(_title_shares(), F.lit(0.0), lambda acc, x: acc + x * x).alias("hhi")


def competition_spread(parsed: DataFrame) -> DataFrame:
    """Clubs with a title share, and the ratio of highest to lowest such share.

    All three figures are null when no club has a title share.
    """
    return parsed.select("doc_id", *_spread())


def _spread() -> list[Column]:
    positive = F.filter(_title_shares(), lambda x: x > 0)
    title_teams = F.size(positive).cast("long")
    some = title_teams > 0
    highest = F.when(some, F.array_max(positive))
    lowest = F.when(some, F.array_min(positive))
    return [
        title_teams.alias("title_teams"),
        highest.alias("highest"),
        lowest.alias("lowest"),
        F.try_divide(highest, lowest).alias("ratio"),
    ]


def favourite(parsed: DataFrame) -> DataFrame:
    """The club with the highest title share per document.

    Ties go to the smallest name by code point; no club and share 0 when no
    share is above 0. The smallest ``(-share, name)`` entry of the map is
    found inside the row.
    """
    return parsed.select("doc_id", *_favourite())


def _favourite() -> list[Column]:
    empty = F.create_map().cast("map<string,double>")
    entries = F.transform(
        F.map_entries(F.coalesce(F.col("champion"), empty)),
        lambda e: F.struct((-e["value"]).alias("k"), e["key"].alias("team"), e["value"].alias("p")),
    )
    best = F.array_min(F.filter(entries, lambda e: e["p"] > 0))
    return [best["team"].alias("team"), F.coalesce(best["p"], F.lit(0.0)).alias("p")]


def champion_table(shares: DataFrame) -> DataFrame:
    """Clubs with a title share, ranked, with the top-quartile flag.

    ``top_quartile`` marks title shares at least the document's 75th
    percentile, linearly interpolated between closest ranks (exact, not
    approximate).
    """
    title = shares.filter(F.col("p_champion") > 0)
    by_doc = Window.partitionBy("doc_id")
    rank = F.row_number().over(by_doc.orderBy(F.col("p_champion").desc(), F.col("team").asc()))
    q3 = F.percentile(F.col("p_champion"), F.lit(0.75)).over(by_doc)
    return title.select(
        "doc_id",
        "league_id",
        "team",
        *SHARE_COLUMNS,
        rank.cast("int").alias("rank"),
        (F.col("p_champion") >= q3).alias("top_quartile"),
    )


def odds_table_all(shares: DataFrame) -> DataFrame:
    """The dashboard's odds table: clubs with a semifinal share.

    Clubs listed in the champion, finalist or semifinalist maps whose
    semifinal share is above 0, with their true quarter-final share.
    """
    listed = F.col("in_champion") | F.col("in_finalist") | F.col("in_semifinalist")
    return shares.filter(listed & (F.col("p_semifinalist") > 0)).select(
        "doc_id", "team", "p_champion", "p_finalist", "p_semifinalist", "p_quarterfinalist"
    )


def long_shares(shares: DataFrame) -> DataFrame:
    """``(doc_id, league_id, team, stage, p)``: one row per club and stage."""
    stack = ", ".join(f"'{s}', p_{s}" for s in STAGES)
    return shares.selectExpr("doc_id", "league_id", "team", f"stack({len(STAGES)}, {stack}) as (stage, p)")


def approx_stage_quartiles(shares: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the shares per stage over all documents and clubs.

    ``percentile_approx`` with ``accuracy`` a keeps a mergeable summary whose
    rank error is at most ``n / a``: 0.01% of n by default, well within 1%.
    Summaries merge on the map side, so no stage's values meet in one task.
    """
    q = F.percentile_approx("p", [0.25, 0.5, 0.75], accuracy)
    return (
        long_shares(shares)
        .groupBy("stage")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("stage", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def stage_funnel(shares: DataFrame) -> DataFrame:
    """Expected clubs left at each stage per document.

    The field size (clubs in the document) then the sum of the shares of
    quarterfinalists, semifinalists, finalists and champions.
    """
    agg = shares.groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("double").alias("field"),
        *[F.sum(f"p_{s}").alias(s) for s in ["quarterfinalist", "semifinalist", "finalist", "champion"]],
    )
    stack = "'field', field, 'quarterfinalist', quarterfinalist, 'semifinalist', semifinalist, 'finalist', finalist, 'champion', champion"
    return agg.selectExpr("doc_id", f"stack(5, {stack}) as (stage, expected_clubs)")


def stage_distribution(shares: DataFrame) -> DataFrame:
    """Box statistics of the shares per document and stage.

    Exact quartiles, whiskers at the furthest values within 1.5 IQR of the
    box, the outliers beyond them, mean and population deviation.
    """
    long = long_shares(shares)
    stats = long.groupBy("doc_id", "stage").agg(
        F.percentile("p", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.avg("p").alias("mean"),
        F.stddev_pop("p").alias("std"),
    ).select(
        "doc_id", "stage", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"), "mean", "std",
    )
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    hi = F.col("q3") + F.lit(1.5) * iqr
    joined = long.join(stats, ["doc_id", "stage"])
    inside = F.col("p").between(lo, hi)
    return joined.groupBy("doc_id", "stage", "q1", "median", "q3", "mean", "std").agg(
        F.min(F.when(inside, F.col("p"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("p"))).alias("whisker_high"),
        F.array_sort(F.collect_list(F.when(~inside, F.col("p")))).alias("outliers"),
    )


def odds_summary(table: DataFrame) -> DataFrame:
    """Per document over the champion table: clubs, favourite, underdog, mean per stage."""
    return table.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("teams"),
        F.min_by("team", F.struct(-F.col("p_champion"), F.col("team"))).alias("favourite"),
        F.max("p_champion").alias("favourite_p"),
        F.min_by("team", F.struct(F.col("p_champion"), F.col("team"))).alias("underdog"),
        F.min("p_champion").alias("underdog_p"),
        *[F.avg(c).alias(f"mean_{c}") for c in SHARE_COLUMNS],
    )


def top_contenders(table: DataFrame, k: int) -> DataFrame:
    """The ``k`` clubs of highest title share per document, with their other shares."""
    return table.filter(F.col("rank") <= k)


def progression_matrix(table: DataFrame) -> DataFrame:
    """Semifinal, final and title shares in percent, two places, by rank."""
    return table.select(
        "doc_id",
        "rank",
        "team",
        format_percent(F.col("p_semifinalist")).alias("semifinal_pct"),
        format_percent(F.col("p_finalist")).alias("final_pct"),
        format_percent(F.col("p_champion")).alias("champion_pct"),
    )


def dashboard_headlines(parsed: DataFrame, top_rated: DataFrame) -> DataFrame:
    """Headline figures per document: favourite, concentration, spread and top-rated club.

    ``top_rated`` has one row per league (``league_id, team, elo``); it is
    joined on the document's league.
    """
    figures = parsed.select("doc_id", "league_id", _hhi(), *_spread(), *_favourite())
    top = top_rated.select("league_id", F.col("team").alias("top_rated"), F.col("elo").alias("top_elo"))
    return (
        figures.join(top, "league_id", "left")
        .select(
            "doc_id",
            "league_id",
            F.col("team").alias("favourite"),
            F.col("p").alias("favourite_p"),
            "hhi",
            "title_teams",
            "ratio",
            "top_rated",
            "top_elo",
        )
    )


def stage_tallies(documents: DataFrame) -> DataFrame:
    """Per document its number of brackets ``n`` and, by stage, how many each club reached it in.

    A body counts if it is exactly one JSON object whose ``num_simulations``
    is a positive whole number. A count that isn't a number from 0 to ``n`` is
    left out, and so is a missing map.
    """
    fields = ", ".join(["num_simulations variant", *(f"{name} string" for name in schemas.STAGE_MAPS)])
    parsed = documents.select("doc_id", "league_id", "written_at", F.from_json(json_object(F.col("body")), fields).alias("d"))
    is_number = F.schema_of_variant("d.num_simulations").rlike("^(BIGINT|DECIMAL|DOUBLE)")
    n = F.when(is_number, F.try_variant_get(F.col("d.num_simulations"), "$", "double"))
    tallies = [
        F.map_filter(json_numbers(F.col(f"d.{name}")), lambda _, count: count.between(0, F.col("n"))).alias(stage)
        for stage, name in zip(STAGES, schemas.STAGE_MAPS)
    ]
    counted = parsed.withColumn("n", n).where((F.col("n") > 0) & (F.col("n") == F.floor("n")))
    return counted.select("doc_id", "league_id", "written_at", "n", *tallies)


def odds_movement(tallies: DataFrame) -> DataFrame:
    """How each club's stage odds moved since its league's previous document.

    One row per document with a previous one (by ``written_at``, then
    ``doc_id``), stage and club that reached the stage in either. ``margin`` is
    what chance alone exceeds in one of twenty comparisons, given both numbers
    of brackets; ``moved`` says that the change is larger.

    Only ids and bracket numbers are put in order. Each count is then sent to
    its own document and to the next one, and both meet in one aggregation, so
    a league with many documents spreads over many tasks.
    """
    order = Window.partitionBy("league_id").orderBy("written_at", "doc_id")
    around = tallies.select(
        "doc_id",
        F.struct(
            F.col("doc_id").alias("doc_id"), F.lag("doc_id").over(order).alias("previous_doc_id"),
            F.lag("n").over(order).alias("n_before"), F.col("n").alias("n_after"),
        ).alias("own"),
        F.struct(
            F.lead("doc_id").over(order).alias("doc_id"), F.col("doc_id").alias("previous_doc_id"),
            F.col("n").alias("n_before"), F.lead("n").over(order).alias("n_after"),
        ).alias("next"),
    )
    by_stage = F.explode(F.create_map(*(x for stage in STAGES for x in (F.lit(stage), F.col(stage))))).alias("stage", "teams")
    counts = tallies.select("doc_id", "league_id", by_stage).select(
        "doc_id", "league_id", "stage", F.explode("teams").alias("team", "count")
    )
    sent = counts.where("count > 0").join(around, "doc_id").select(
        "league_id", "stage", "team", "count", F.posexplode(F.array("own", "next")).alias("is_before", "pair")
    )
    both = (
        sent.where("pair.doc_id IS NOT NULL AND pair.previous_doc_id IS NOT NULL")
        .groupBy("pair", "league_id", "stage", "team")
        .agg(
            F.coalesce(F.max(F.when(F.col("is_before") == 1, F.col("count"))), F.lit(0.0)).alias("before"),
            F.coalesce(F.max(F.when(F.col("is_before") == 0, F.col("count"))), F.lit(0.0)).alias("after"),
        )
        .select("pair.*", "league_id", "stage", "team", "before", "after")
    )
    q = (F.col("before") + F.col("after")) / (F.col("n_before") + F.col("n_after"))
    return (
        both.withColumns({"p_before": F.col("before") / F.col("n_before"), "p_after": F.col("after") / F.col("n_after")})
        .withColumn("change", F.col("p_after") - F.col("p_before"))
        .withColumn("margin", 1.96 * F.sqrt(q * (1 - q) * (1 / F.col("n_before") + 1 / F.col("n_after"))))
        .withColumn("moved", F.abs("change") > F.col("margin"))
        .select(
            "doc_id", "league_id", "previous_doc_id", "stage", "team", "p_before", "p_after", "change", "margin", "moved"
        )
    )
