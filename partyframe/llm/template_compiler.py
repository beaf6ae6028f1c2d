"""Compile chat templates to nested Python closures after a single constant-folding pass.

Templates can access only plain values and registered functions, never Python object attributes. Each template has
exactly one message loop, and variables assigned in it are scoped to one iteration. Any slice of a conversation can
therefore be rendered independently, so very long conversations can be split across tasks.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import chain, groupby
from typing import Any

from partyframe.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Expression,
    ForEachMessage,
    Generation,
    If,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)

Scope = dict[str, Any]


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    try:
        return container[key]
    except (LookupError, TypeError):
        raise TemplateError(
            f"there is no {key!r} in a {type(container).__name__}"
        ) from None


def _raise_template_error(message: str):
    raise TemplateError(message)


FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "[]": _get_item,
    "[,]": lambda *items: items,
    "length": len,
    "trim": lambda value: _to_text(value).strip(),
    "lower": lambda value: _to_text(value).lower(),
    "upper": lambda value: _to_text(value).upper(),
    "capitalize": lambda value: _to_text(value).capitalize(),
    "replace": lambda value, old, new: _to_text(value).replace(old, new),
    "raise_exception": _raise_template_error,
}


@dataclass
class _RenderBuffer:
    """Accumulates rendered text and the code point spans of its ``generation`` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


class Template:
    """A compiled chat template.

    Args:
        constants: Values shared by all conversations, such as special tokens.
        filters: Additional functions available to the template. They must have no side effects.

    Attributes:
        tree: The syntax tree after constant folding.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self._constants = dict(constants or {})
        self._functions = FUNCTIONS | dict(filters or {})
        self.tree = self._fold_block(parse(source))
        loop_indices = [
            i
            for i, statement in enumerate(self.tree)
            if isinstance(statement, ForEachMessage)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one loop over the messages, outside other blocks"
            )
        loop, names = self.tree[loop_indices[0]], set()
        self._message = self._unless_constant(loop.name)
        self._opening = self._compile_block(self.tree[: loop_indices[0]], names)
        self._turn = self._compile_block(loop.body, names | {loop.name, "loop"})
        self._closing = self._compile_block(self.tree[loop_indices[0] + 1 :], names)

    def render(
        self,
        messages: Sequence[Mapping[str, Any]],
        start_index: int = 0,
        total_messages: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``messages`` and return the text with the code point spans of its ``generation`` blocks.

        ``messages`` may be a slice starting at ``start_index`` in a conversation of length ``total_messages``.
        """
        total_messages = len(messages) if total_messages is None else total_messages
        buffer, scope = _RenderBuffer(), {}
        self._opening(scope, buffer if start_index == 0 else _RenderBuffer())
        for i, message in enumerate(messages, start_index):
            loop = dict(
                index0=i,
                index=i + 1,
                first=i == 0,
                last=i + 1 == total_messages,
                length=total_messages,
            )
            self._turn(scope | {self._message: message, "loop": loop}, buffer)
        if start_index + len(messages) == total_messages:
            self._closing(scope, buffer)
        return "".join(buffer.pieces), buffer.spans

    def _unless_constant(self, name: str) -> str:
        if name in self._constants:
            raise TemplateError(f"{name} is a constant and cannot be set")
        return name

    def _fold(self, expression: Expression | None) -> Expression | None:
        match expression:
            case Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case Apply(function, arguments):
                if function not in self._functions:
                    raise TemplateError(f"{function} is not a known filter")
                folded = tuple(map(self._fold, arguments))
                if all(isinstance(argument, Constant) for argument in folded):
                    # Leave failing calls unfolded so they raise only if evaluated at render time.
                    with suppress(TemplateError, TypeError, ArithmeticError):
                        return Constant(
                            self._functions[function](
                                *(argument.value for argument in folded)
                            )
                        )
                return Apply(function, folded)
            case Conditional(test, body, orelse):
                test = self._fold(test)
                if isinstance(test, Constant):
                    return self._fold(body if test.value else orelse) or test
                return Conditional(test, self._fold(body), self._fold(orelse))
        return expression

    def _fold_statement(self, statement: Statement) -> Iterator[Statement]:
        match statement:
            case Output(value):
                yield Output(self._fold(value))
            case Assign(name, value):
                yield Assign(self._unless_constant(name), self._fold(value))
            case Generation(body):
                yield Generation(self._fold_block(body))
            case ForEachMessage(name, body):
                yield ForEachMessage(name, self._fold_block(body))
            case If(test, body, orelse):
                test = self._fold(test)
                if isinstance(test, Constant):
                    yield from self._fold_block(body if test.value else orelse)
                else:
                    yield If(test, self._fold_block(body), self._fold_block(orelse))

    def _fold_block(self, block: Block) -> Block:
        """Constant-fold each statement and merge adjacent constant outputs."""
        folded = []
        statements = chain.from_iterable(map(self._fold_statement, block))
        for is_constant, group in groupby(statements, _is_constant_output):
            if not is_constant:
                folded += group
            elif text := "".join(_to_text(output.value.value) for output in group):
                folded.append(Output(Constant(text)))
        return tuple(folded)

    def _compile(
        self, expression: Expression, names: set[str]
    ) -> Callable[[Scope], Any]:
        match expression:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                if name not in names:
                    raise TemplateError(f"{name} is not defined")
                return lambda scope: scope.get(name)
            case Apply(function, arguments):
                func = self._functions[function]
                compiled_args = [self._compile(arg, names) for arg in arguments]
                return lambda scope: func(*[arg(scope) for arg in compiled_args])
            case Conditional(test, body, orelse):
                test, body, orelse = (
                    node and self._compile(node, names) for node in (test, body, orelse)
                )
                if body and orelse:
                    return lambda scope: body(scope) if test(scope) else orelse(scope)
                return (
                    (lambda scope: test(scope) and body(scope))
                    if body
                    else (lambda scope: test(scope) or orelse(scope))
                )

    def _compile_statement(
        self, statement: Statement, names: set[str]
    ) -> Callable[[Scope, _RenderBuffer], None]:
        match statement:
            case Output(value):
                return _make_output_renderer(self._compile(value, names))
            case Assign(name, value):
                evaluate = self._compile(value, names)
                names.add(name)
                return lambda scope, buffer: scope.update({name: evaluate(scope)})
            case If(test, body, orelse):
                test, body, orelse = self._compile(test, names), *(
                    self._compile_block(block, names) for block in (body, orelse)
                )
                return lambda scope, buffer: (
                    body(scope, buffer) if test(scope) else orelse(scope, buffer)
                )
            case Generation(body):
                return _make_generation_renderer(self._compile_block(body, names))
        raise TemplateError(
            "the loop over the messages cannot stand inside another block"
        )

    def _compile_block(
        self, block: Block, names: set[str]
    ) -> Callable[[Scope, _RenderBuffer], None]:
        renderers = [self._compile_statement(statement, names) for statement in block]

        def render_block(scope: Scope, buffer: _RenderBuffer) -> None:
            for renderer in renderers:
                renderer(scope, buffer)

        return renderers[0] if len(renderers) == 1 else render_block


def _is_constant_output(statement: Statement) -> bool:
    return isinstance(statement, Output) and isinstance(statement.value, Constant)


def _make_output_renderer(
    evaluate: Callable[[Scope], Any],
) -> Callable[[Scope, _RenderBuffer], None]:
    def render_output(scope: Scope, buffer: _RenderBuffer) -> None:
        text = _to_text(evaluate(scope))
        buffer.pieces.append(text)
        buffer.length += len(text)

    return render_output


def _make_generation_renderer(
    body: Callable[[Scope, _RenderBuffer], None],
) -> Callable[[Scope, _RenderBuffer], None]:
    def render_generation(scope: Scope, buffer: _RenderBuffer) -> None:
        start = buffer.length
        num_prior_spans = len(buffer.spans)
        body(scope, buffer)
        buffer.spans[num_prior_spans:] = [(start, buffer.length)]

    return render_generation
