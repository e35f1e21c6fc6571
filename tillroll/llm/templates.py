"""A small sandboxed template language, compiled to Python closures.

    {{ expression }}                          its value as text
    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}  text that a model is to learn

Expressions have names, strings, numbers, lists, ``a.b`` and ``a["b"]`` (both
look a key up in a mapping), ``+``, comparisons, ``and``, ``or``, ``not``, and
calls of the functions given to ``compile_template``.  Nothing else is allowed,
so a template reaches no attribute, module or built-in of Python.  Inside a
loop, ``loop.first``, ``loop.last`` and ``loop.index`` (from 0) are set.

Whatever depends on no name is computed once, when the template is compiled.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
COMPARE = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}


class TemplateError(ValueError):
    """The template is not in the language described above."""


class Value:
    """An expression: a closure over the names in scope, or a constant."""

    def __init__(self, run: Callable[[dict], Any], *parts: "Value", constant: bool | None = None):
        self.constant = all(part.constant for part in parts) if constant is None else constant
        if self.constant:
            value = run({})
            run = lambda names: value
        self.run = run


class Output:
    """What a rendering has written so far: pieces, their length, and the learned spans."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _look_up(holder: Any, key: Any) -> Any:
    if isinstance(holder, Mapping) or (isinstance(holder, (list, str)) and isinstance(key, int)):
        return holder[key]
    raise TemplateError(f"cannot look up {key!r}")


def compile_expression(text: str, functions: Mapping[str, Callable]) -> Value:
    def visit(node: ast.AST) -> Value:
        match node:
            case ast.Constant(value=str() | int() | float() | bool() | None as value):
                return Value(lambda names: value, constant=True)
            case ast.Name(id=name):
                return Value(lambda names: names[name], constant=False)
            case ast.List(elts=items):
                parts = [visit(item) for item in items]
                return Value(lambda names: [part.run(names) for part in parts], *parts)
            case ast.Attribute(value=holder, attr=key):
                part = visit(holder)
                return Value(lambda names: _look_up(part.run(names), key), part)
            case ast.Subscript(value=holder, slice=index):
                part, at = visit(holder), visit(index)
                return Value(lambda names: _look_up(part.run(names), at.run(names)), part, at)
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                a, b = visit(left), visit(right)
                return Value(lambda names: a.run(names) + b.run(names), a, b)
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
                a, b, compare = visit(left), visit(right), COMPARE[type(op)]
                return Value(lambda names: compare(a.run(names), b.run(names)), a, b)
            case ast.BoolOp(op=op, values=values):
                parts, wanted = [visit(value) for value in values], isinstance(op, ast.Or)
                return Value(lambda names: any(p.run(names) for p in parts) if wanted else all(p.run(names) for p in parts), *parts)
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                part = visit(operand)
                return Value(lambda names: not part.run(names), part)
            case ast.Call(func=ast.Name(id=name), args=args, keywords=[]) if name in functions:
                parts, function = [visit(arg) for arg in args], functions[name]
                return Value(lambda names: function(*(part.run(names) for part in parts)), *parts)
        raise TemplateError(f"not allowed in a template: {text.strip()}")

    try:
        return visit(ast.parse(text.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {text.strip()}") from error


Step = Callable[[dict, Output], None]


def _text(text: str) -> Step:
    return lambda names, out: out.write(text)


def _insert(value: Value) -> Step:
    return lambda names, out: out.write(str(value.run(names)))


def _all(steps: list[Step]) -> Step:
    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _loop(name: str, items: Value, body: Step) -> Step:
    def run(names: dict, out: Output) -> None:
        found = list(items.run(names))
        for index, item in enumerate(found):
            loop = {"first": index == 0, "last": index == len(found) - 1, "index": index}
            body({**names, name: item, "loop": loop}, out)

    return run


def _choose(options: list[tuple[Value, Step]]) -> Step:
    def run(names: dict, out: Output) -> None:
        for condition, body in options:
            if condition.run(names):
                return body(names, out)

    return run


def _learned(body: Step) -> Step:
    def run(names: dict, out: Output) -> None:
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))

    return run


def compile_template(source: str, functions: Mapping[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that renders the template with the names it is given.

    It returns the text and the spans written inside ``{% generation %}``."""
    functions = functions or {}
    tokens: list[tuple[str, str]] = []
    at = 0
    for tag in TAG.finditer(source):
        tokens += [("text", source[at : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    tokens = [token for token in [*tokens, ("text", source[at:])] if token != ("text", "")]
    tokens.reverse()

    def block(*ends: str) -> tuple[Step, str]:
        """The steps up to one of the tags ``ends``, and that tag."""
        steps: list[Step] = []
        constant = ""

        def flush() -> None:
            nonlocal constant
            if constant:
                steps.append(_text(constant))
            constant = ""

        while tokens:
            kind, text = tokens.pop()
            if kind == "text":
                constant += text
                continue
            if kind == "value":
                value = compile_expression(text, functions)
                if value.constant:
                    constant += str(value.run({}))
                else:
                    flush()
                    steps.append(_insert(value))
                continue
            flush()
            word = text.split(None, 1)[0] if text else ""
            if word in ends:
                return _all(steps), text
            if loop := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", text, re.DOTALL):
                steps.append(_loop(loop[1], compile_expression(loop[2], functions), block("endfor")[0]))
            elif word == "generation":
                steps.append(_learned(block("endgeneration")[0]))
            elif word == "if":
                options, tag = [], text
                while tag != "endif":
                    condition = "True" if tag == "else" else tag.split(None, 1)[1]
                    body, following = block("elif", "else", "endif")
                    options.append((compile_expression(condition, functions), body))
                    tag = following
                steps.append(_choose(options))
            else:
                raise TemplateError(f"unexpected tag: {text}")
        flush()
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return _all(steps), ""

    program = block()[0]

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        program(names, out)
        return "".join(out.pieces), out.spans

    return render
