"""A small template language for conversations, compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks ``{% if %}``,
``{% elif %}``, ``{% else %}``, ``{% endif %}``, ``{% for x in list %}``,
``{% endfor %}``, ``{% generation %}`` and ``{% endgeneration %}``.  What is
written inside a generation block is what a model learns to write.

Expressions have strings, numbers, ``true``, ``false``, ``none``, names, keys
(``turn.role``, ``turn['role']``), filters (``text | trim``), ``not``, ``and``,
``or``, ``in``, comparisons, ``+`` and ``a if test else b``.  There are no
calls and no attributes, only keys of the given data, so a template can't
reach anything else.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

PIECE = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.S)
SYMBOL = re.compile(r"""\s*(?:(?P<string>"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(?P<number>\d+)"""
                    r"""|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[-+<>().|\[\]]))""", re.S)
COMPARISONS = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt,
               "<=": operator.le, ">=": operator.ge, "in": lambda a, b: a in b}
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
CONSTANTS = {"true": True, "false": False, "none": None}
FILTERS: dict[str, Callable[[Any], Any]] = {
    "trim": lambda x: str(x).strip(), "upper": lambda x: str(x).upper(), "lower": lambda x: str(x).lower(),
    "length": len}


class TemplateError(ValueError):
    """The template can't be read."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function without side effects of other expressions."""

    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Choice:
    """``then`` if ``test`` holds, else ``other``; only one of them is worked out."""

    test: Any
    then: Any
    other: Any


@dataclass(frozen=True)
class Write:
    value: Any


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class Output:
    """What a rendering has written so far; ``spans`` are the generated parts."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, value: Any) -> None:
        text = "" if value is None else str(value)
        self.parts.append(text)
        self.length += len(text)


def _key(data: Any, key: Any) -> Any:
    """A key of given data; what is missing is none."""
    if isinstance(data, dict):
        return data.get(key)
    if isinstance(data, (list, str)) and isinstance(key, int) and -len(data) <= key < len(data):
        return data[key]
    return None


def _join(a: Any, b: Any) -> Any:
    return str(a) + str(b) if isinstance(a, str) or isinstance(b, str) else a + b


class _Expression:
    """Reads one expression, weakest operators first."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.symbols, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            m = SYMBOL.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.symbols.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.at = 0

    def peek(self) -> str | None:
        kind, text = self.symbols[self.at] if self.at < len(self.symbols) else (None, None)
        return None if kind == "string" else text

    def take(self, *wanted: str) -> str | None:
        if self.peek() in wanted:
            self.at += 1
            return self.symbols[self.at - 1][1]
        return None

    def need(self, text: str) -> None:
        if not self.take(text):
            raise TemplateError(f"expected {text!r}")

    def whole(self) -> Any:
        found = self.choice()
        if self.at < len(self.symbols):
            raise TemplateError(f"unexpected {self.symbols[self.at][1]!r}")
        return found

    def choice(self) -> Any:
        value = self.either()
        if self.take("if"):
            test = self.either()
            self.need("else")
            return Choice(test, value, self.choice())
        return value

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = Choice(left, left, self.both())
        return left

    def both(self) -> Any:
        left = self.negated()
        while self.take("and"):
            left = Choice(left, self.negated(), left)
        return left

    def negated(self) -> Any:
        if self.take("not"):
            return Apply(operator.not_, (self.negated(),))
        left = self.sum()
        while sign := self.take(*COMPARISONS):
            left = Apply(COMPARISONS[sign], (left, self.sum()))
        return left

    def sum(self) -> Any:
        left = self.filtered()
        while self.take("+"):
            left = Apply(_join, (left, self.filtered()))
        return left

    def filtered(self) -> Any:
        value = self.value()
        while self.take("|"):
            name = self.peek()
            self.at += 1
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = Apply(self.filters[name], (value,))
        return value

    def value(self) -> Any:
        if self.at == len(self.symbols):
            raise TemplateError("the expression ends too early")
        kind, text = self.symbols[self.at]
        self.at += 1
        if kind == "string":
            found = Const(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        elif kind == "number":
            found = Const(int(text))
        elif kind == "name":
            found = Const(CONSTANTS[text]) if text in CONSTANTS else Name(text)
        elif text == "(":
            found = self.choice()
            self.need(")")
        else:
            raise TemplateError(f"unexpected {text!r}")
        while sign := self.take(".", "["):
            if sign == ".":
                kind, text = self.symbols[self.at] if self.at < len(self.symbols) else (None, None)
                if kind != "name":
                    raise TemplateError("expected a key after the dot")
                self.at += 1
                found = Apply(_key, (found, Const(text)))
            else:
                found = Apply(_key, (found, self.choice()))
                self.need("]")
        return found


def parse(source: str, filters: dict[str, Callable] = FILTERS) -> tuple:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for m in PIECE.finditer(source):
        if m.start() > at:
            pieces.append(("text", source[at:m.start()]))
        pieces.append(("write", m[1]) if m[1] is not None else ("block", m[2].strip()))
        at = m.end()
    pieces.append(("text", source[at:]))
    read = lambda text: _Expression(text, filters).whole()
    next_piece = iter(pieces).__next__

    def body(*ends: str) -> tuple[tuple, str]:
        nodes: list = []
        while True:
            try:
                kind, text = next_piece()
            except StopIteration:
                if ends:
                    raise TemplateError(f"a block without {ends[-1]}") from None
                return tuple(nodes), ""
            word, _, rest = text.partition(" ")
            if kind == "text":
                nodes.append(Write(Const(text)))
            elif kind == "write":
                nodes.append(Write(read(text)))
            elif word in ends:
                return tuple(nodes), text
            elif word == "if":
                nodes.append(branch(rest))
            elif word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.*)", rest, re.S)):
                nodes.append(For(m[1], read(m[2]), body("endfor")[0]))
            elif word == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected block {text!r}")

    def branch(test: str) -> If:
        then, end = body("elif", "else", "endif")
        if end.startswith("elif"):
            other: tuple = (branch(end[5:]),)
        else:
            other = body("endif")[0] if end == "else" else ()
        return If(read(test), then, other)

    return body()[0]


def fold(node: Any) -> Any:
    """The same tree with everything worked out that doesn't depend on data."""
    if isinstance(node, tuple):
        nodes: list = []
        for one in map(fold, node):
            for x in one if isinstance(one, tuple) else (one,):
                last = nodes[-1] if nodes else None
                if isinstance(x, Write) and isinstance(last, Write) and isinstance(x.value, Const) \
                        and isinstance(last.value, Const):
                    texts = ["" if w.value.value is None else str(w.value.value) for w in (last, x)]
                    nodes[-1] = Write(Const("".join(texts)))
                else:
                    nodes.append(x)
        return tuple(nodes)
    if isinstance(node, Apply):
        arguments = tuple(map(fold, node.arguments))
        if all(isinstance(a, Const) for a in arguments):
            return Const(node.function(*[a.value for a in arguments]))
        return Apply(node.function, arguments)
    if isinstance(node, (Choice, If)):
        test = fold(node.test)
        if isinstance(test, Const):
            return fold(node.then if test.value else node.other)
        return type(node)(test, fold(node.then), fold(node.other))
    if isinstance(node, Write):
        return Write(fold(node.value))
    if isinstance(node, For):
        return For(node.name, fold(node.items), fold(node.body))
    if isinstance(node, Generation):
        return Generation(fold(node.body))
    return node


def _value(node: Any) -> Callable[[dict], Any]:
    """A closure that works an expression out."""
    if isinstance(node, Const):
        return lambda _, value=node.value: value
    if isinstance(node, Name):
        return lambda names, name=node.name: names.get(name)
    if isinstance(node, Choice):
        test, then, other = _value(node.test), _value(node.then), _value(node.other)
        return lambda names: then(names) if test(names) else other(names)
    function, arguments = node.function, [_value(a) for a in node.arguments]
    if len(arguments) == 1:
        return lambda names, one=arguments[0]: function(one(names))
    return lambda names, one=arguments[0], two=arguments[1]: function(one(names), two(names))


def _writer(node: Any) -> Callable[[dict, Output], None]:
    """A closure that writes a part of the template."""
    if isinstance(node, tuple):
        writers = [_writer(x) for x in node]

        def write_all(names: dict, out: Output) -> None:
            for write in writers:
                write(names, out)
        return write_all
    if isinstance(node, Write):
        value = _value(node.value)
        return lambda names, out: out.write(value(names))
    if isinstance(node, If):
        test, then, other = _value(node.test), _writer(node.then), _writer(node.other)
        return lambda names, out: then(names, out) if test(names) else other(names, out)
    if isinstance(node, For):
        items, body = _value(node.items), _writer(node.body)

        def repeat(names: dict, out: Output) -> None:
            found = items(names) or ()
            for i, item in enumerate(found):
                loop = {"index": i + 1, "first": i == 0, "last": i + 1 == len(found)}
                body(names | {node.name: item, "loop": loop}, out)
        return repeat
    body = _writer(node.body)

    def generated(names: dict, out: Output) -> None:
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))
    return generated


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[..., Output]:
    """A function that renders the template with the names it is given."""
    write = _writer(fold(parse(source, FILTERS | (filters or {}))))

    def render(**names: Any) -> Output:
        out = Output()
        write(names, out)
        return out
    return render
