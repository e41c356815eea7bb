"""Chat formatting: conversations rendered by a compiled template, with the text a model learns to write marked."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.template import Piece, compile_template
from pitchside.llm.words import bound_batches

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

#: Turns between control strings; what assistants say is to be learned. ``prompt`` opens a turn to be generated.
CHAT = (
    f"{{% for turn in turns %}}{TURN}{{{{ turn.role|escape }}}}{SAYS}"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|escape }}{% endgeneration %}"
    f"{{% else %}}{{{{ turn.text|escape }}}}{{% endif %}}{END}{{% endfor %}}"
    f"{{% if prompt %}}{TURN}assistant{SAYS}{{% endif %}}"
)

# Characters of a row of output at most, unless one text is longer.
ROW_CHARS = 1 << 20

# Where a control string of a common chat format begins: <|...|>, <s>, </s>, <<SYS>>, [INST], [/INST].
_CONTROL = re.compile(r"\\|<(?=\||<|/?s>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str | None) -> str:
    """``text`` without control strings: a backslash after their first character, and each own backslash doubled."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text or "")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def merged(pieces: Iterable[Piece]) -> Iterator[Piece]:
    """Neighbouring pieces of one kind as one, up to the length of a row."""
    held, size, kind = [], 0, False
    for text, learned in pieces:
        if held and (learned != kind or size + len(text) > ROW_CHARS):
            yield "".join(held), kind
            held, size = [], 0
        if text:
            held.append(text)
            size, kind = size + len(text), learned
    if held:
        yield "".join(held), kind


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about a megabyte."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total > ROW_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)


def _format(template: str, prompt: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})

        def rows() -> Iterator[tuple]:
            for conversation, turns in groupby(_rows(batches), itemgetter("conv_id")):
                for place, (text, learned) in enumerate(merged(render({"turns": turns, "prompt": prompt}))):
                    yield conversation, place, text, learned

        schema = pa.schema(
            [("conv_id", pa.int64()), ("place", pa.int64()), ("text", pa.string()), ("learned", pa.bool_())]
        )
        yield from _batches(rows(), schema, lambda row: 100 + len(row[2]))

    return run


def format_conversations(conversations: DataFrame, template: str = CHAT, prompt: bool = False) -> DataFrame:
    """Every conversation of ``conversations(conv_id, turn, role, text)`` as the template renders it.

    Returns rows of ``conv_id``, ``place``, ``text`` and ``learned``. The texts
    of a conversation, joined in order of ``place``, are its formatted text;
    the ``learned`` ones are under the loss mask. The template sees the rows as
    ``turns``, ordered by turn, role and text with nulls first, and ``prompt``.
    A null role or text is empty. Repeated rows are turns like any other, and
    rows without a conversation id form one conversation. Other columns are
    not read.

    A conversation streams through one task in order, a turn at a time, so its
    length is not bounded by memory. Rows come clustered by conversation and in
    order.
    """
    bound_batches(conversations.sparkSession)
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.mapInArrow(_format(template, prompt), "conv_id long, place long, text string, learned boolean")


def read_turns(pieces: Iterable[Piece]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, read from text that ``CHAT`` has rendered."""
    held: list[str] = []
    for text, _ in pieces:
        *ended, rest = text.split(END)
        for part in ended:
            role, _, said = "".join([*held, part]).removeprefix(TURN).partition(SAYS)
            held = []
            yield unescape(role), unescape(said)
        held.append(rest)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conversation, group in groupby(_rows(batches), itemgetter("conv_id")):
            loss, turns, counts = hashlib.sha256(), hashlib.sha256(), {"turns": 0, "loss": 0, "chars": 0}

            def pieces() -> Iterator[Piece]:
                for row in group:
                    counts["chars"] += len(row["text"])
                    if row["learned"]:
                        learned = unescape(row["text"])
                        counts["loss"] += len(learned)
                        loss.update(learned.encode())
                    yield row["text"], row["learned"]

            for role, text in read_turns(pieces()):
                counts["turns"] += 1
                turns.update(f"{role}\n{text}\n".encode())
            yield conversation, counts["turns"], turns.hexdigest(), counts["loss"], loss.hexdigest(), counts["chars"]

    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    yield from _batches(rows(), pa.schema(list(zip(names, kinds))), lambda row: 300)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of what can be read back from its formatted text.

    ``formatted`` is what ``format_conversations`` returns for ``CHAT``, in that
    order. The digests cover all turns (role and text, a line each) and all
    learned text, both as they were before escaping.
    """
    return formatted.mapInArrow(
        _digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
