"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in xs %}``,
``{% if c %}``, ``{% elif c %}``, ``{% else %}`` and ``{% generation %}``, each
closed by its ``end...``.  It is parsed into a tree, constant parts are
evaluated once, and the rest becomes nested Python closures.  Expressions know
literals, names, keys of mappings (``turn.text``), ``+``, comparisons, ``and``,
``or``, ``not`` and filters, which apply to all on their left (``turn.text | escape``);
nothing else of Python can be reached.  Text inside ``{% generation %}`` is what a model learns to write.

Conversations are streamed: turns are read while the template runs, and the
result leaves in parts, so a conversation of any length needs little memory.

Turns are ordered by their number, nulls first, ties by role and text.  A null
role or text is empty.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings with a meaning in the formatted text, and the template that uses them.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}{% if loop.first %}<s>{% endif %}[INST]{{ turn.role | escape }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)
#: Characters after which a part of a conversation is handed on.
PART = 1_000_000

# A control string inside a text gets a backslash after its first character.
# If it has some there already it gets one more, so every text can be restored.
_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(r"(?:<s>)?\[INST\](.*?)\[/INST\](.*?)</s>", re.S)


def escape(text: str) -> str:
    return _PLAIN.sub(lambda _: "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt, ast.LtE: operator.le, ast.GtE: operator.ge}

Scope = dict[str, object]
Value = Callable[[Scope], object]
#: Yields pieces of text, each with whether the model learns to write it.
Node = Callable[[Scope, bool], Iterator[tuple[str, bool]]]


class TemplateError(ValueError):
    """The template is not well formed or asks for what it may not use."""


def _constant(value: object) -> Value:
    def get(scope: Scope) -> object:
        return value

    get.constant = True
    return get


def _folded(get: Value, *parts: Value) -> Value:
    """The closure itself, or its value if all its parts are constant."""
    return _constant(get({})) if all(hasattr(p, "constant") for p in parts) else get


def _expression(node: ast.AST) -> Value:
    match node:
        case ast.Constant(value=str() | int() | bool() | None as value):
            return _constant(value)
        case ast.Name(id="true" | "false" | "none" as name):
            return _constant({"true": True, "false": False, "none": None}[name])
        case ast.Name(id=name):
            return lambda scope: scope.get(name)
        case ast.Attribute(value=of, attr=key) | ast.Subscript(value=of, slice=ast.Constant(value=str() as key)):
            mapping = _expression(of)
            return lambda scope: found.get(key) if isinstance(found := mapping(scope), dict) else None
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            value, apply = _expression(left), FILTERS[name]
            return _folded(lambda scope: apply(_text(value(scope))), value)
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            a, b = _expression(left), _expression(right)
            return _folded(lambda scope: _text(a(scope)) + _text(b(scope)), a, b)
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            a, b, compare = _expression(left), _expression(right), _COMPARE[type(op)]
            return _folded(lambda scope: compare(a(scope), b(scope)), a, b)
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            value = _expression(operand)
            return _folded(lambda scope: not value(scope), value)
        case ast.BoolOp(op=op, values=values):
            parts, wanted = [_expression(v) for v in values], isinstance(op, ast.Or)
            decide = any if wanted else all
            return _folded(lambda scope: decide(p(scope) for p in parts), *parts)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _parse(source: str) -> Value:
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


def _sequence(nodes: list[Node | str]) -> Node:
    """Run nodes in order; neighbouring texts become one."""
    merged: list[Node | str] = []
    for node in nodes:
        if isinstance(node, str) and merged and isinstance(merged[-1], str):
            merged[-1] += node
        elif node != "":
            merged.append(node)

    def run(scope: Scope, learned: bool) -> Iterator[tuple[str, bool]]:
        for node in merged:
            if isinstance(node, str):
                yield node, learned
            else:
                yield from node(scope, learned)

    return run


def _loop(name: str, items: Value, body: Node) -> Node:
    def run(scope: Scope, learned: bool) -> Iterator[tuple[str, bool]]:
        rest, end = iter(items(scope) or ()), object()
        item, index = next(rest, end), 0
        while item is not end:
            following = next(rest, end)
            loop = {"index": index + 1, "first": index == 0, "last": following is end}
            yield from body(scope | {name: item, "loop": loop}, learned)
            item, index = following, index + 1

    return run


def _choice(branches: list[tuple[Value, Node]]) -> Node:
    def run(scope: Scope, learned: bool) -> Iterator[tuple[str, bool]]:
        for condition, body in branches:
            if condition(scope):
                yield from body(scope, learned)
                return

    return run


def compile_template(source: str) -> Node:
    """Compile a template into a function of (names, learned)."""
    tokens = re.split(r"({{.*?}}|{%.*?%})", source, flags=re.S)
    tokens.reverse()

    def block(*ends: str) -> tuple[Node, str]:
        nodes: list[Node | str] = []
        while tokens:
            token = tokens.pop()
            if token.startswith("{{"):
                value = _parse(token[2:-2])
                if hasattr(value, "constant"):
                    nodes.append(_text(value({})))
                else:
                    nodes.append(lambda scope, learned, value=value: iter([(_text(value(scope)), learned)]))
            elif token.startswith("{%"):
                tag, _, rest = token[2:-2].strip().partition(" ")
                if tag in ends:
                    return _sequence(nodes), f"{tag} {rest}"
                if tag == "for" and (found := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.S)):
                    nodes.append(_loop(found[1], _parse(found[2]), block("endfor")[0]))
                elif tag == "generation":
                    body = block("endgeneration")[0]
                    nodes.append(lambda scope, learned, body=body: body(scope, True))
                elif tag == "if":
                    branches, end = [], f"if {rest}"
                    while not end.startswith("endif"):
                        word, _, condition = end.partition(" ")
                        body, end = block("elif", "else", "endif") if word != "else" else block("endif")
                        branches.append((_parse(condition) if word != "else" else _constant(True), body))
                    nodes.append(_choice([b for b in branches if not hasattr(b[0], "constant") or b[0]({})]))
                else:
                    raise TemplateError(f"unknown block: {token}")
            else:
                nodes.append(token)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return _sequence(nodes), ""

    return block()[0]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render (conv_id, turn, role, text) rows with a template that loops over ``turns``.

    Returns (conv_id, part, text, learned): the parts of each formatted
    conversation, and in each the [start, end) character ranges of learned text.
    """
    compile_template(template)  # a mistake shows before the job starts

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)

        def parts(conversation: object, rows: Iterator[dict]) -> Iterator[dict]:
            turns = ({"role": r["role"] or "", "text": r["text"] or ""} for r in rows)
            number, size, pieces, learned = 0, 0, [], []
            for text, is_learned in run({"turns": turns}, False):
                if size + len(text) > PART and pieces:
                    yield {"conv_id": conversation, "part": number, "text": "".join(pieces), "learned": learned}
                    number, size, pieces, learned = number + 1, 0, [], []
                if is_learned:
                    learned.append([size, size + len(text)])
                pieces.append(text)
                size += len(text)
            yield {"conv_id": conversation, "part": number, "text": "".join(pieces), "learned": learned}

        for conversation, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            for part in parts(conversation, rows):
                yield pa.RecordBatch.from_pylist([part], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("learned", pa.list_(pa.list_(pa.int32())))])
    ordered = (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(render, "conv_id long, part int, text string, learned array<array<int>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of their turns and of the learned texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, parts in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            rest = ""
            for part in parts:
                formatted_chars += len(part["text"])
                for start, end in part["learned"]:
                    text = unescape(part["text"][start:end])
                    loss.update(text.encode())
                    loss_chars += len(text)
                rest, done = rest + part["text"], 0
                for turn in _TURN.finditer(rest):
                    turns.update("".join(f"{unescape(x)}\n" for x in turn.groups()).encode())
                    n_turns, done = n_turns + 1, turn.end()
                rest = rest[done:]
            if rest:
                raise ValueError(f"conversation {conversation} ends within a turn")
            row = [conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=schema)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(read, ", ".join(f"{n} {'string' if n.endswith('sha256') else 'long'}" for n in names))
