"""The main text of web pages, chosen by a linear-chain conditional random field.

A page is read into its leaf blocks, the texts between borders of block
elements. Each block is described by the elements it lies in, the words in
their classes and ids, and the shape of its text. The model scores each
block's label, main text or not, and each pair of neighbouring labels; the
best labelling of the whole page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.page_samples import MAIN, sample_pages
from pitchside.llm.words import bound_batches, text_chunks
from pitchside.sources.tables import table_path

#: Elements whose borders end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section"
    " select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without text of their own. All that ``head`` may hold is hidden or void, and its end tag may be left out.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements whose content is never page text.
HIDDEN = frozenset("iframe noscript object script style svg template textarea title".split())
#: Elements that end an open one of the same group when they begin.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
SIBLINGS |= {"th": SIBLINGS["td"], "option": {"option"}}
#: Elements that such an end doesn't reach out of.
HOLDS = frozenset("article aside body div dl html main ol section table ul".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?A-Za-z][^>]*>""", re.DOTALL
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    features: frozenset[str]


class _Element(NamedTuple):
    tag: str
    features: frozenset[str]


def read_blocks(html: str) -> list[Block]:
    """The non-empty leaf blocks of a page, in order, with references decoded and white space as one space."""
    blocks: list[Block] = []
    held: list[str] = []
    linked = 0
    where = frozenset()
    stack = [_Element("", frozenset())]
    places: dict[str, list[int]] = {}  # of the open elements in the stack, by tag

    def end_block() -> None:
        nonlocal linked
        if held and (text := " ".join(unescape("".join(held)).split())):
            shape = {f"length {min(len(text).bit_length(), 8)}"}
            if 2 * linked > len(text):
                shape.add("links")
            if text[-1] in ".!?":
                shape.add("sentence")
            blocks.append(Block(text, where | shape))
        held.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal where, linked
        if text:
            if not held:
                where = stack[-1].features
            held.append(text)
            if any(x.tag == "a" for x in stack[-3:]):
                linked += len(text)

    def close(tags: set[str], within: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies around the place first."""
        place = max((places[tag][-1] for tag in tags if places.get(tag)), default=0)
        if place and not any(places[tag][-1] > place for tag in within if places.get(tag)):
            for element in stack[place:]:
                places[element.tag].pop()
            del stack[place:]

    done, last = 0, html.rfind(">") + 1  # no tag ends later
    while m := _TAG.search(html, done, last):
        add(html[done : m.start()])
        done = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            held.append(" ")
        if m[1]:
            close({tag}, frozenset())
        elif tag == "svg" and m[3].endswith("/"):
            continue  # of the hidden elements, only this one may be closed by its own tag
        elif tag in HIDDEN:
            hidden = re.compile(f"</{tag}\\b[^>]*>", re.IGNORECASE).search(html, done)
            done = hidden.end() if hidden else len(html)
        elif tag not in VOID:
            if tag in SIBLINGS:
                close(SIBLINGS[tag], HOLDS)
            elif tag in BLOCKS:
                close({"p"}, HOLDS)
            words = {w for name in _NAMED.findall(m[3] or "") for w in _WORD.findall(name.lower())}
            own = {f"in {tag}", *(f"named {w}" for w in words)} if tag in BLOCKS else words and {f"named {w}" for w in words}
            above = stack[-1].features
            places.setdefault(tag, []).append(len(stack))
            stack.append(_Element(tag, above if not own or own <= above else above | own))
    add(html[done:])
    end_block()
    return blocks


class Model(NamedTuple):
    """Weights of main text against other text, by feature; ``follow[a, b]`` is the score of label b after a."""

    weights: dict[str, float]
    bias: float
    follow: np.ndarray


def fit_pages(pages: list[list[tuple[frozenset[str], bool]]], rounds: int = 400, penalty: float = 2e-3) -> Model:
    """Maximise the penalised likelihood of labelled blocks by gradient steps over all pages at once.

    The expected labels and label pairs come from the forward-backward
    recursion; pages are padded to the length of the longest.
    """
    names = sorted({name for page in pages for features, _ in page for name in features})
    number = {name: k for k, name in enumerate(names)}
    n, length = len(pages), max(map(len, pages))
    x = np.zeros((n, length, len(names) + 1))
    x[:, :, -1] = 1
    y, real = np.zeros((n, length), int), np.zeros((n, length), bool)
    for i, page in enumerate(pages):
        for j, (features, label) in enumerate(page):
            x[i, j, [number[f] for f in features]] = 1
            y[i, j], real[i, j] = label, True
    pair = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][pair], y[:, 1:][pair]), 1)
    weights, follow = np.zeros(x.shape[2]), np.zeros((2, 2))
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in (weights, follow)]
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros((n, length)), x @ weights], 2)
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, length):
            into = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follow, 1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], into, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            out = np.logaddexp.reduce(follow + (score[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(real[:, t + 1, None], out, 0)
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        main = np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None]) * real
        both = ahead[:, :-1, :, None] + follow + (score[:, 1:] + back[:, 1:])[:, :, None] - total[:, None, None, None]
        gradients = (
            np.einsum("ij,ijk->k", main - y * real, x) / n + penalty * weights,
            ((np.exp(np.minimum(both, 0)) * pair[:, :, None, None]).sum((0, 1)) - seen) / n + penalty * follow,
        )
        for values, gradient, (mean, square) in zip((weights, follow), gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(dict(zip(names, weights.tolist())), float(weights[-1]), follow)


def learn_layout() -> Model:
    """The model of the labelled sample pages."""
    return fit_pages([[(b.features, b.text.startswith(MAIN)) for b in read_blocks(page)] for page in sample_pages()])


def main_blocks(blocks: list[Block], model: Model) -> list[bool]:
    """The most likely labelling of a page's blocks, by the Viterbi algorithm; ties go to other text."""
    (stay, enter), (leave, remain) = model.follow.tolist()
    other, main, steps = 0.0, 0.0, []
    for k, block in enumerate(blocks):
        score = model.bias + sum(model.weights.get(f, 0.0) for f in block.features)
        if k:
            steps.append((main + leave > other + stay, main + remain > other + enter))
            other, main = max(other + stay, main + leave), max(other + enter, main + remain)
        main += score
    labels = [main > other] if blocks else []
    for step in reversed(steps):
        labels.append(step[labels[-1]])
    return labels[::-1]


def main_text(html: str, model: Model) -> str:
    """The main blocks of a page, a line each."""
    blocks = read_blocks(html)
    return "\n".join(b.text for b, keep in zip(blocks, main_blocks(blocks, model)) if keep)


def _extract(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_chunks(batch["html"]):
                part = batch.slice(start, end - start)
                texts = [main_text(html or "", model.value) for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(texts, pa.string())], ["id", "text"])

    return run


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", model: Model | None = None
) -> DataFrame:
    """The main text of every page: ``id_col`` and ``text``, one line per block.

    The text is the article without menus, headers, footers, sidebars,
    notices, adverts, forms and reader comments. It is empty for a null or
    empty page and for one without an article. Each page is read by itself, so
    repeated rows and null ids need no care; the id may have any type, also a
    struct of several columns. Other columns are not read. ``model`` defaults
    to that of the sample pages.
    """
    bound_batches(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or learn_layout())
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    schema = rows.select("id", F.lit("").alias("text")).schema
    return rows.mapInArrow(_extract(shared), schema).withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page, with its length in characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(F.struct("page_id", "url").alias("page"), "html")
    return extract_main_text(pages, "page").select("page.*", "text", F.char_length("text").cast("long").alias("n_chars"))
