"""A small sandboxed template language, compiled to Python closures.

Templates have text, ``{{ expression }}``, and the tags ``if``/``elif``/
``else``, ``for name in expression`` and ``generation``, which marks the text
that a model is to learn to write. Expressions are strings, numbers, names,
members (``message.text``), filters (``text|trim``), ``+``, ``==``, ``!=``,
``not``, ``and`` and ``or``. A member is an entry of a mapping and never a
Python attribute, and only the filters given to ``compile_template`` can be
called, so a template can neither reach Python objects nor change anything.

Compiling parses the template into a syntax tree, replaces constant parts by
their values, and turns each node into a closure. Rendering yields pieces of
text, so a conversation of any length is rendered turn by turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

#: A piece of output, and whether it lies in a ``generation`` block.
Piece = tuple[str, bool]
Render = Callable[[dict[str, Any]], Iterator[Piece]]
Value = Callable[[Mapping[str, Any]], Any]


class TemplateError(ValueError):
    """The template is malformed."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Member(NamedTuple):
    owner: Any
    key: str


class Call(NamedTuple):
    """A function of the values of its arguments: an operator or a filter."""

    function: Callable
    arguments: tuple


class Output(NamedTuple):
    value: Any


class If(NamedTuple):
    condition: Any
    body: list
    otherwise: list


class For(NamedTuple):
    name: str
    items: Any
    body: list


class Generation(NamedTuple):
    body: list


_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([0-9]+)|([A-Za-z_]\w*)|(==|!=|[|.+()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}
_CONSTANTS = {"true": True, "false": False, "none": None}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters, self.tokens, end = filters, [], 0
        source = source.strip()
        while end < len(source):
            if not (m := _TOKENS.match(source, end)):
                raise TemplateError(f"unexpected {source[end:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            end = m.end()
        self.tokens.append((0, ""))

    def parse(self) -> Any:
        tree = self.disjunction()
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def accept(self, *words: str) -> str | None:
        kind, word = self.tokens[0]
        return self.tokens.pop(0)[1] if kind in (3, 4) and word in words else None

    def disjunction(self) -> Any:
        left = self.conjunction()
        while self.accept("or"):
            left = fold(Call(lambda a, b: a or b, (left, self.conjunction())))
        return left

    def conjunction(self) -> Any:
        left = self.negation()
        while self.accept("and"):
            left = fold(Call(lambda a, b: a and b, (left, self.negation())))
        return left

    def negation(self) -> Any:
        if self.accept("not"):
            return fold(Call(lambda a: not a, (self.negation(),)))
        left = self.total()
        while operator := self.accept("==", "!="):
            same = operator == "=="
            left = fold(Call(lambda a, b, same=same: (a == b) is same, (left, self.total())))
        return left

    def total(self) -> Any:
        left = self.filtered()
        while self.accept("+"):
            left = fold(Call(lambda a, b: a + b, (left, self.filtered())))
        return left

    def filtered(self) -> Any:
        tree = self.atom()
        while mark := self.accept("|", "."):
            kind, word = self.tokens.pop(0)
            if kind != 3 or mark == "|" and word not in self.filters:
                raise TemplateError(f"unknown {'filter' if mark == '|' else 'member'} {word!r}")
            tree = fold(Call(self.filters[word], (tree,))) if mark == "|" else Member(tree, word)
        return tree

    def atom(self) -> Any:
        if self.accept("("):
            tree = self.disjunction()
            if not self.accept(")"):
                raise TemplateError("missing )")
            return tree
        kind, word = self.tokens.pop(0)
        if kind == 1:
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.DOTALL))
        if kind == 2:
            return Constant(int(word))
        if kind == 3:
            return Constant(_CONSTANTS[word]) if word in _CONSTANTS else Name(word)
        raise TemplateError(f"unexpected {word or 'end'!r}")


def fold(tree: Call) -> Call | Constant:
    """The value of a call whose arguments are all constant, else the call."""
    if all(isinstance(x, Constant) for x in tree.arguments):
        return Constant(tree.function(*(x.value for x in tree.arguments)))
    return tree


def parse_template(source: str, filters: Mapping[str, Callable]) -> list:
    """The syntax tree of a template, constant parts folded."""
    parts, end = [], 0
    for m in _TAGS.finditer(source):
        parts += [("text", source[end : m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        end = m.end()
    parts.append(("text", source[end:]))
    parts.reverse()

    def expression(text: str) -> Any:
        return _Expression(text, filters).parse()

    def block(*ends: str) -> tuple[list, str]:
        """Nodes up to one of the tags ``ends``, and that tag."""
        nodes: list = []
        while parts:
            kind, text = parts.pop()
            if kind != "tag":
                nodes.append(Output(Constant(text) if kind == "text" else expression(text)))
                continue
            word, _, rest = text.partition(" ")
            if word in ends:
                return joined(nodes), text
            if word == "if":
                nodes += condition(rest)
            elif word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*) +in +(.+)", rest, re.DOTALL)):
                nodes.append(For(m[1], expression(m[2]), block("endfor")[0]))
            elif word == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {text!r}")
        if "" in ends:
            return joined(nodes), ""
        raise TemplateError(f"missing {ends[-1]}")

    def condition(test: str) -> list:
        """An ``if`` from its test on; only the branch taken if the test is constant."""
        tree, otherwise = expression(test), []
        body, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            otherwise = condition(end[4:])
        elif end == "else":
            otherwise = block("endif")[0]
        if isinstance(tree, Constant):
            return body if tree.value else otherwise
        return [If(tree, body, otherwise)]

    return block("")[0]


def joined(nodes: list) -> list:
    """``nodes`` with neighbouring constant outputs made one and empty ones left out."""
    result: list = []
    for node in nodes:
        if isinstance(node, Output) and isinstance(node.value, Constant):
            text = _text(node.value.value)
            if result and isinstance(result[-1], Output) and isinstance(result[-1].value, Constant):
                text = result.pop().value.value + text
            if text:
                result.append(Output(Constant(text)))
        else:
            result.append(node)
    return result


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _value(tree: Any) -> Value:
    """The closure that computes an expression."""
    match tree:
        case Constant(value):
            return lambda names: value
        case Name(name):
            return lambda names: names.get(name)
        case Member(owner, key):
            inner = _value(owner)

            def member(names: Mapping[str, Any]) -> Any:
                found = inner(names)
                return found.get(key) if isinstance(found, Mapping) else None

            return member
        case Call(function, arguments):
            values = [_value(x) for x in arguments]
            return lambda names: function(*(v(names) for v in values))
    raise TypeError(tree)


def _render(nodes: list, learned: bool = False) -> Render:
    """The closure that renders a list of nodes."""
    steps: list[Render] = []
    for node in nodes:
        match node:
            case Output(Constant(text)):
                steps.append(lambda names, piece=(text, learned): iter((piece,)))
            case Output(tree):
                steps.append(lambda names, value=_value(tree): iter(((_text(value(names)), learned),)))
            case If(tree, body, otherwise):
                test, yes, no = _value(tree), _render(body, learned), _render(otherwise, learned)
                steps.append(lambda names, test=test, yes=yes, no=no: (yes if test(names) else no)(names))
            case Generation(body):
                steps.append(_render(body, True))
            case For(name, tree, body):
                steps.append(_loop(name, _value(tree), _render(body, learned)))

    def run(names: dict[str, Any]) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)

    return run


def _loop(name: str, items: Value, body: Render) -> Render:
    def run(names: dict[str, Any]) -> Iterator[Piece]:
        found = items(names)
        for item in found if isinstance(found, Iterable) else ():
            yield from body({**names, name: item})

    return run


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Render:
    """A function that renders ``source`` for the names it is given, piece by piece."""
    return _render(parse_template(source, filters or {}))
