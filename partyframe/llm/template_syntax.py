"""Syntax tree and parser for a small, sandboxed, Jinja-style chat template language.

``{{ expression }}`` outputs a value, ``{# ... #}`` is a comment, and a ``-`` just inside a tag delimiter strips the
adjacent whitespace. The statements are ``if``, ``elif`` and ``else``; ``set name = expression``;
``for name in messages``; and ``generation``, which marks its content for inclusion in the training loss. Blocks close
with ``endif``, ``endfor`` and ``endgeneration``.

Expressions support strings, integers, ``true``, ``false``, ``none``, lists, names, ``a.key``, ``a[key]``,
``a | filter``, ``%``, ``+``, ``-``, ``~``, comparisons, ``in``, ``not``, ``and``, ``or``, ``a if test else b`` and
filter calls.
"""

import ast
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

_STRING = r"""'(?:\\.|[^'\\])*+'|"(?:\\.|[^"\\])*+\""""
_TAG = re.compile(
    rf"\{{\{{(?P<output>(?:{_STRING}|[^'\"])*?)\}}\}}|\{{%(?P<statement>(?:{_STRING}|[^'\"])*?)%\}}"
    r"|\{#(?P<comment>.*?)#\}|(?P<unclosed>\{[{%#])",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed, attempts a disallowed operation, or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    function: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """Evaluates to ``yes`` if ``test`` is truthy, otherwise ``no``. A ``None`` branch returns the value of ``test``."""

    test: "Expression"
    yes: "Expression | None"
    no: "Expression | None"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    yes: "Block"
    no: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


@dataclass(frozen=True)
class ForEachMessage:
    name: str
    body: "Block"


Expression = Constant | Name | Apply | Conditional
Statement = Output | Assign | If | Generation | ForEachMessage
Block = tuple[Statement, ...]


def parse(source: str) -> Block:
    """Parse template source into a syntax tree."""
    return _parse_block(_pieces(source), ())[0]


class _TagParser:
    """Recursive descent parser for the contents of a single tag."""

    def __init__(self, source: str):
        self._source = source
        self._tokens = deque(_TOKEN.findall(source))

    def accept(self, *expected: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in expected
            else None
        )

    def expect(self, *expected: str) -> str:
        return self.accept(*expected) or self._fail(" or ".join(expected))

    def name(self) -> str:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0].isidentifier()
            else self._fail("a name")
        )

    def close(self) -> None:
        if self._tokens:
            self._fail("the end of the tag")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.close()
        return value

    def _fail(self, expected: str):
        raise TemplateError(f"expected {expected} in {self._source.strip()!r}")

    def _expression(self) -> Expression:
        value = self._either()
        if not self.accept("if"):
            return value
        return Conditional(
            self._either(),
            value,
            self._expression() if self.accept("else") else Constant(""),
        )

    def _either(self) -> Expression:
        value = self._both()
        return Conditional(value, None, self._either()) if self.accept("or") else value

    def _both(self) -> Expression:
        value = self._negation()
        return Conditional(value, self._both(), None) if self.accept("and") else value

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),)) if self.accept("not") else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            return self._postfix()
        value = self._binary(level + 1)
        while operator := self.accept(*_PRECEDENCE[level]):
            operator = f"not {self.expect('in')}" if operator == "not" else operator
            value = Apply(operator, (value, self._binary(level + 1)))
        return value

    def _postfix(self) -> Expression:
        value = self._atom()
        while operator := self.accept(".", "[", "|"):
            if operator == ".":
                value = Apply("[]", (value, Constant(self.name())))
            elif operator == "[":
                value = Apply("[]", (value, *self._list("]")))
            else:
                value = Apply(
                    self.name(), (value, *(self._list(")") if self.accept("(") else ()))
                )
        return value

    def _atom(self) -> Expression:
        if self.accept("-"):
            return Apply("-", (Constant(0), self._atom()))
        if self.accept("["):
            return Apply("[,]", self._list("]"))
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self._tokens and self._tokens[0].isdecimal():
            return Constant(int(self._tokens.popleft()))
        if self._tokens and self._tokens[0][0] in "'\"":
            return Constant(
                ast.literal_eval(self._tokens.popleft().replace("\n", "\\n"))
            )
        name = self.name()
        if name in _LITERALS:
            return Constant(_LITERALS[name])
        return Apply(name, self._list(")")) if self.accept("(") else Name(name)

    def _list(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)


def _pieces(source: str) -> Iterator[Output | _TagParser]:
    """Yield ``Output`` nodes for literal text and output tags, and a parser for each statement tag."""
    position, strip_next = 0, False
    for match in _TAG.finditer(source):
        kind = match.lastgroup
        content = match[match.lastgroup]
        text = source[position : match.start()]
        if kind == "unclosed":
            raise TemplateError(f"the tag at character {match.start()} is not closed")
        text = text.lstrip() if strip_next else text
        yield Output(Constant(text.rstrip() if content.startswith("-") else text))
        position = match.end()
        strip_next = content.endswith("-")
        if kind != "comment":
            tag = _TagParser(content.removeprefix("-").removesuffix("-"))
            yield Output(tag.last_expression()) if kind == "output" else tag
    yield Output(
        Constant(source[position:].lstrip() if strip_next else source[position:])
    )


def _parse_block(
    fragments: Iterator[Output | _TagParser], terminators: tuple[str, ...]
) -> tuple[Block, str | None, _TagParser | None]:
    """Parse up to one of ``terminators`` and return the statements, the matched terminator and its tag's parser."""
    statements = []
    for fragment in fragments:
        if isinstance(fragment, Output):
            statements.append(fragment)
        elif terminator := fragment.accept(*terminators):
            if terminator != "elif":
                fragment.close()
            return tuple(statements), terminator, fragment
        else:
            statements.append(
                _parse_statement(
                    fragment.expect("if", "set", "for", "generation"),
                    fragment,
                    fragments,
                )
            )
    if terminators:
        raise TemplateError(f"{terminators[-1]} is missing")
    return tuple(statements), None, None


def _parse_statement(
    keyword: str, tag: _TagParser, fragments: Iterator[Output | _TagParser]
) -> Statement:
    if keyword == "if":
        test = tag.last_expression()
        body, terminator, end_tag = _parse_block(fragments, ("elif", "else", "endif"))
        if terminator == "elif":
            return If(test, body, (_parse_statement("if", end_tag, fragments),))
        return If(
            test,
            body,
            _parse_block(fragments, ("endif",))[0] if terminator == "else" else (),
        )
    if keyword == "generation":
        tag.close()
        return Generation(_parse_block(fragments, ("endgeneration",))[0])
    name = tag.name()
    if keyword == "set":
        tag.expect("=")
        return Assign(name, tag.last_expression())
    tag.expect("in")
    tag.expect("messages")
    tag.close()
    return ForEachMessage(name, _parse_block(fragments, ("endfor",))[0])
