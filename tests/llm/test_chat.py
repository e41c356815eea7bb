"""Templates and chat formatting. All conversations are made up."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchside.llm.chat import escape, format_conversations, formatted_digests, read_turns, unescape
from pitchside.llm.template import Constant, Output, TemplateError, compile_template, parse_template

PARTS = ["\\", "<", "|", "s>", "/", "[", "INST]", "a", "<|end|>", "</s>", "<s>", "<<SYS>>", "[/INST]", "\n"]


def _render(source: str, **names) -> str:
    return "".join(text for text, _ in compile_template(source, {"upper": str.upper})(names))


@given(st.lists(st.sampled_from(PARTS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = escape(text)
    assert unescape(escaped) == text
    assert not any(control in escaped for control in ("<|", "</s>", "<s>", "<<SYS>>", "[INST]", "[/INST]"))


def test_templates_render_names_branches_and_loops():
    source = "{% for x in xs %}{% if x.n == 1 %}one{% elif x.n == 2 and not x.off %}two{% else %}{{ x.n }}{% endif %};{% endfor %}"
    assert _render(source, xs=[{"n": 1}, {"n": 2}, {"n": 2, "off": True}, {"n": 3}]) == "one;two;2;3;"
    assert _render("{{ a.b.c }}{{ missing }}{{ 'x' + 'y' | upper }}", a={"b": {"c": 5}}) == "5xY"


def test_constants_are_folded():
    tree = parse_template("a{{ 'b'|upper }}{% if 1 == 2 %}{{ x }}{% else %}c{% endif %}", {"upper": str.upper})
    assert tree == [Output(Constant("aBc"))]


def test_templates_reach_no_python_attributes():
    assert _render("{{ x.__class__ }}{{ x.upper }}", x="text") == ""
    for source in ("{{ x|eval }}", "{{ x() }}", "{% include 'a' %}", "{% if x %}", "{{ 'a }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(source)


def test_conversations_read_back_as_they_were(spark):
    rows = [
        (1, 1, "assistant", "<|end|> \\ [INST]", 0), (1, 0, "user", "hi\n", 0), (1, 2, "assistant", None, 0),
        (2, None, None, None, 0), (2, 5, "user", "x", 0), (2, 5, "user", "x", 0), (None, 0, "assistant", "y" * 3_000_000, 0),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    formatted = format_conversations(chats)
    pieces = {}
    for r in formatted.collect():
        pieces.setdefault(r.conv_id, []).append((r.place, r.text, r.learned))
    turns = {k: list(read_turns((t, m) for _, t, m in sorted(v))) for k, v in pieces.items()}
    assert turns[1] == [("user", "hi\n"), ("assistant", "<|end|> \\ [INST]"), ("assistant", "")]
    assert turns[2] == [("", ""), ("user", "x"), ("user", "x")]
    assert [unescape(t) for _, t, learned in sorted(pieces[1]) if learned] == ["<|end|> \\ [INST]"]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in formatted_digests(formatted).collect()}
    assert digests == {1: (3, 16), 2: (3, 0), None: (1, 3_000_000)}
    assert formatted_digests(format_conversations(chats.where("false"))).collect() == []


def test_prompt_opens_a_turn(spark):
    chats = spark.createDataFrame([(1, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    text = "".join(r.text for r in format_conversations(chats, prompt=True).collect())
    assert text == "<|turn|>user<|says|>hi<|end|><|turn|>assistant<|says|>"
