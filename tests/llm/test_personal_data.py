"""Personal data: plain patterns, disguises and places in the source. All identifiers are made up."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.llm.personal_data import KINDS, detect, find_personal_data, find_spans, redact_personal_data, redacted

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain(text: str) -> list[tuple[int, int, int]]:
    """Each pattern as written, with its check on the whole match."""
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    digits = {m: re.sub("[^0-9]", "", m[0]) for p in (CARD, PHONE) for m in p.finditer(text)}
    found += [(m.start(), 2, m.end()) for m, d in digits.items() if m.re is CARD and 14 <= len(d) <= 19 and _luhn(d)]
    found += [(m.start(), 3, m.end()) for m, d in digits.items() if m.re is PHONE and 10 <= len(d) <= 15]
    return sorted(found)


@given(st.text("aB.@-+ 0123459(_é", max_size=70))
@settings(max_examples=3000, deadline=None)
def test_detectors_equal_their_patterns(text):
    assert list(map(tuple, detect(text))) == _plain(text)


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("mail jane.doe [at] post (dot) example (dot) com now", "email", "jane.doe [at] post (dot) example (dot) com"),
        ("so jane at example dot com, yes", "email", "jane at example dot com"),
        ("jаne@exаmple.com", "email", "jаne@exаmple.com"),
        ("x jane@exam​ple.com", "email", "jane@exam​ple.com"),
        ("card ４１１１ １１１１ １１１１ １１１１.", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("at one nine two dot one six eight dot one dot one two", "ip", "one nine two dot one six eight dot one dot one two"),
        ("call plus four nine one five one two three four five six", "phone", "plus four nine one five one two three four five six"),
        ("so jane (at) example dot com, yes", "email", "jane (at) example dot com"),
        ("so jane@example dot com, yes", "email", "jane@example dot com"),
        ("so jane at example (dot) com, yes", "email", "jane at example (dot) com"),
        ("so jane at mail.example dot com, yes", "email", "jane at mail.example dot com"),
        ("so jane.doe at example.com, yes", "email", "jane.doe at example.com"),
        ("so jane dot doe at example dot com, yes", "email", "jane dot doe at example dot com"),
        ("at one two seven dot zero dot zero dot one, yes", "ip", "one two seven dot zero dot zero dot one"),
        ("at 192 dot one six eight dot 1 dot 12, yes", "ip", "192 dot one six eight dot 1 dot 12"),
        ("call +49 one five one 2345 six seven, yes", "phone", "+49 one five one 2345 six seven"),
        ("call plus 49 151 234567, yes", "phone", "plus 49 151 234567"),
        ("card 4111 1111 one one one one 1111, yes", "card", "4111 1111 one one one one 1111"),
    ],
)
def test_disguised_identifiers_are_found_at_their_place(text, kind, found):
    plain, hidden = find_spans(text)
    assert plain == [] and [(KINDS[s.kind], text[s.start : s.end]) for s in hidden] == [(kind, found)]


@pytest.mark.parametrize(
    "text",
    ["Look at example.com dot by dot.", "One, two, three at most.", "Meet at noon (at the dot).", "Привет всем", "a (at) b", "Look at example.com.", "Two 2024 one 5."],
)
def test_ordinary_prose_is_left_alone(text):
    assert find_spans(text) == ([], [])


def test_other_numbers_beside_a_spelled_digit_keep_their_place():
    text = "Rows 1 2 3 4 5 10.0.0.1 7 8 9 two more"
    assert find_spans(text) == ([(15, 1, 23)], [])
    assert redacted(text) == "Rows 1 2 3 4 5 <IP> 7 8 9 two more"
    assert redacted("ids 7 one two 10 dot 0 dot 0 dot 1 and 8 nine") == "ids 7 one two <IP> and 8 nine"


def test_hard_long_texts_finish():
    start = time.process_time()
    addresses = " ".join(f"10.{k % 250}.{k % 99}.{k % 7}" for k in range(10_000))
    plain, hidden = find_spans(addresses + " one two")
    assert (len(plain), hidden) == (10_000, [])
    name = "jane (at) example dot com"
    assert redacted(name + " " * 1_000_000 + name) == "<EMAIL>" + " " * 1_000_000 + "<EMAIL>"
    assert time.process_time() - start < 10


def test_a_word_beside_a_number_is_not_part_of_it():
    assert find_spans("+49 151 2345678 one day")[1] == []


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 100_000, "+1" * 100_000, "one two " * 40_000, "one 2 " * 50_000, "a dot " * 50_000, "one dot " * 40_000, "1 dot a at " * 30_000):
        find_spans(text)


def test_tables_with_nulls_and_other_columns(spark):
    rows = [(1, "a@b.co and 1.2.3.4", "s"), (1, None, "s"), (None, "", None), (2, "1.2.3.999", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = [(r.doc_id, [(s.kind, s.start, s.end, s.disguised) for s in r.spans]) for r in find_personal_data(docs).collect()]
    assert got[0] == (1, [("email", 0, 6, False), ("ip", 11, 18, False)])
    assert [x[1] for x in got[1:]] == [[], [], []]
    clean = redact_personal_data(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.collect()] == ["<EMAIL> and <IP>", None, "", "1.2.3.999"]
    assert find_personal_data(docs.where("false")).collect() == []
