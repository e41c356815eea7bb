"""Scalar column expressions.

Every function here returns a native ``Column``: it runs inside whole-stage
code generation and never calls Python per row. Where input can be dirty the
``try_`` variants are used, because the session runs in ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that still maps to a valid timestamp (year 9999).
_MAX_EPOCH_SECONDS = 253402300799


# Date formats that write a year, month and day as 4, 2 and 2 digits, with plain marks between them.
_NUMERIC_FORMAT = re.compile(r"(?:(?<!y)yyyy(?!y)|(?<!M)MM(?!M)|(?<!d)dd(?!d)|[-/. ])+")
# The epoch as a zone-less timestamp.
_EPOCH = "1970-01-01 00:00:00"


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a zone-less UTC timestamp; null if absent, 0 or invalid.

    The seconds are added to the zone-less epoch, so the result does not
    depend on the session's time zone.
    """
    valid = seconds.isNotNull() & (seconds != 0) & (F.abs(seconds) <= _MAX_EPOCH_SECONDS)
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.when(valid, F.timestamp_add("SECOND", seconds, epoch))


def fitted_date(text: Column, formats: list[str] | tuple[str, ...]) -> Column:
    """``date`` and ``format`` of the first format that fits the whole text; null if none does.

    A text fits only if it is a real date written exactly as the format writes
    it: neither ``31/02/2020`` nor ``1/2/2020`` is ``dd/MM/yyyy``.
    """
    readings = []
    for fmt in formats:
        date = F.try_to_date(text, fmt)
        if _NUMERIC_FORMAT.fullmatch(fmt):
            # Most texts are no dates, and trying to read one costs far more than seeing that.
            shape = re.sub("[yMd]", "[0-9]", re.sub(r"([^yMd])", r"[\1]", fmt))
            date = F.when(text.rlike(f"^{shape}$"), date)
        fits = (F.date_format(date, fmt) == text) & (F.year(date) <= 9999)
        readings.append(F.when(fits, F.struct(date.alias("date"), F.lit(fmt).alias("format"))))
    return F.coalesce(*readings)


def season_label(start_year: Column) -> Column:
    """Start year 2023 to the season label ``2023-2024``."""
    return F.format_string("%d-%d", start_year, start_year + 1)


def match_result(home_goals: Column, away_goals: Column) -> Column:
    """``H``, ``A`` or ``D`` from the goals; null if either goal is null."""
    return (
        F.when(home_goals > away_goals, F.lit("H"))
        .when(home_goals < away_goals, F.lit("A"))
        .when(home_goals == away_goals, F.lit("D"))
    )


def encode_target(result: Column) -> Column:
    """Outcome class: ``D`` is 0, ``H`` is 1, anything else (``A`` or null) is 2."""
    return (
        F.when(result == "H", F.lit(1))
        .when(result == "D", F.lit(0))
        .otherwise(F.lit(2))
        .cast("int")
    )


def expected_score(own: Column, opponent: Column, scale: float = 400.0) -> Column:
    """Elo expectation ``1 / (1 + 10^((opponent - own) / scale))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (opponent - own) / F.lit(scale)))


def decisive_odds(p_home: Column, p_away: Column) -> Column:
    """Home side's share of the decisive odds, ``p_home / (p_home + p_away)``; 0.5 if both are 0."""
    total = p_home + p_away
    return F.when(total > 0, p_home / total).otherwise(F.lit(0.5))


def format_percent(p: Column, places: int = 2) -> Column:
    """Probability as a percentage rounded half-even to ``places`` decimals."""
    return F.bround(p * F.lit(100.0), places)


def json_object(body: Column) -> Column:
    """``body`` if it is exactly one valid JSON object, else null.

    Spark's parser stops after the first value, so the body is put inside an
    object that must come out with its two own entries and nothing more. A
    repeated key within the body is valid.
    """
    wrapped = F.concat(F.lit('{"value":'), body, F.lit(',"end":true}'))
    entries = F.from_json(wrapped, "map<string,string>")
    return F.when(body.rlike(r"^\s*\{") & (F.size(entries) == 2), F.element_at(F.map_values(entries), 1))


def json_numbers(text: Column) -> Column:
    """A JSON object's entries as numbers, 0 for values that aren't numbers; null if it isn't an object."""
    values = F.from_json(text, "map<string,variant>")
    return F.transform_values(
        values,
        lambda _, v: F.when(
            F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(v, "$", "double")
        ).otherwise(0.0),
    )


def unit_hash(*parts: Column) -> Column:
    """A uniform number in [0, 1) from the md5 of the parts joined by ``|``.

    It depends only on the values, never on partitioning or row order, so a
    draw made from it is the same on every run and every cluster size.
    """
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
