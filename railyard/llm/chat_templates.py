"""Chat templates compiled to Python closures that also mark what a model should learn.

The template language has text, ``{{ expression }}``, ``{% for x in list %}``,
``{% if %} / {% elif %} / {% else %}``, ``{% set x = expression %}``, ``{# comment #}``
and ``{% generation %}``, whose content is the part to learn. A dash inside a tag
(``{%- -%}``) strips blanks next to it. Expressions read names, keys, list places and
slices, compare, choose (``a if test else b``), test (``x is defined``), join (``+``,
``~``) and filter (``text | escape``). Names set inside a loop end with each turn of it;
what must outlast it goes into a ``namespace()``. Besides that and ``raise_exception``,
templates can call a few methods of texts only, and reach no attributes of Python
objects, so templates from outside can be run.
"""

from __future__ import annotations

import ast
import hashlib
import io
import operator
import re
import tokenize
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.batches import map_batches

#: Marks of turns. ``escape`` breaks them up wherever texts or roles hold them.
CONTROLS = ("<s>", "</s>", "<t>")
TEMPLATE = """\
{%- for message in messages -%}
<s>{{ message.role | escape }}<t>
{%- if message.role == 'assistant' -%}
{% generation %}{{ message.text | escape }}{% endgeneration %}
{%- else -%}
{{ message.text | escape }}
{%- endif -%}
</s>
{%- endfor -%}
"""


class TemplateError(ValueError):
    """A template that does not parse or asks for what the language does not have."""


def escape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    """Put a backslash after the first character of each control string.

    Control strings that already have backslashes there get one more, so that
    ``unescape`` gives back every text.
    """
    return re.sub(_control_pattern(controls, ""), r"\g<0>\\", text)


def unescape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    """The text that ``escape`` was given."""
    return re.sub(_control_pattern(controls, r"\\"), lambda m: m[0][:-1], text)


def _control_pattern(controls: tuple[str, ...], last: str) -> str:
    return "|".join(rf"{re.escape(c[0])}\\*{last}(?={re.escape(c[1:])})" for c in controls)


# --- syntax tree -----------------------------------------------------------------------

@dataclass
class Text:
    text: str


@dataclass
class Show:
    value: ast.expr


@dataclass
class For:
    name: str
    over: ast.expr
    body: list


@dataclass
class If:
    branches: list[tuple[ast.expr, list]]


@dataclass
class Set:
    name: str
    key: str | None
    value: ast.expr


@dataclass
class Generation:
    body: list


_TAG = re.compile(r"\{([{%#])(-?)(.*?)(-?)[}%#]\}", re.S)
_WORDS = {"true": True, "false": False, "none": None}


#: Python operators that bind as the template's own do: a filter before ``+``, a ``~`` after it.
_STAND_INS = {"|": "**", "~": "|"}


_STRING = re.compile(r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\"""", re.S)


def _expression(source: str) -> ast.expr:
    source = _STRING.sub(lambda m: m[0].replace("\n", "\\n"), source)  # strings may hold line breaks
    try:
        tokens = [t[:2] for t in tokenize.generate_tokens(io.StringIO(f"({source.strip()})").readline)]
        if (tokenize.OP, "**") in tokens:
            raise SyntaxError("no powers")
        return ast.parse(tokenize.untokenize(
            (kind, _STAND_INS.get(text, text) if kind == tokenize.OP else text) for kind, text in tokens).strip(), mode="eval").body
    except (SyntaxError, tokenize.TokenError) as e:
        raise TemplateError(f"not an expression: {source.strip()!r}") from e


def parse(template: str) -> list:
    """The template's syntax tree."""
    tokens: list[tuple[str, str]] = []
    end, strip = 0, False
    for m in [*_TAG.finditer(template), None]:
        text = template[end:m.start() if m else None]
        text = text.lstrip() if strip else text
        tokens.append(("text", text.rstrip() if m and m[2] else text))
        if m:
            tokens.append((m[1], m[3].strip()))
            end, strip = m.end(), bool(m[4])
    body, stop = _block(iter(tokens))
    if stop:
        raise TemplateError(f"{stop!r} closes nothing")
    return body


def _block(tokens: Iterator[tuple[str, str]]) -> tuple[list, str]:
    """Nodes up to the tag that ends the block, and that tag."""
    body: list = []
    for kind, content in tokens:
        if kind == "text":
            body.append(Text(content))
        elif kind == "{":
            body.append(Show(_expression(content)))
        elif kind == "%":
            word, _, rest = content.partition(" ")
            if word == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest.strip(), re.S)):
                inner, stop = _block(tokens)
                body.append(For(m[1], _expression(m[2]), inner))
                _closed(stop, "endfor")
            elif word == "if":
                branches, test = [], _expression(rest)
                while True:
                    inner, stop = _block(tokens)
                    branches.append((test, inner))
                    if not stop.startswith(("elif ", "else")):
                        break
                    test = _expression(stop[5:]) if stop.startswith("elif ") else ast.Constant(True)
                body.append(If(branches))
                _closed(stop, "endif")
            elif word == "set" and (m := re.fullmatch(r"(\w+)(?:\.(\w+))?\s*=(.+)", rest.strip(), re.S)):
                body.append(Set(m[1], m[2], _expression(m[3])))
            elif word == "generation":
                inner, stop = _block(tokens)
                body.append(Generation(inner))
                _closed(stop, "endgeneration")
            elif word in ("elif", "else", "endif", "endfor", "endgeneration"):
                return body, content
            else:
                raise TemplateError(f"unknown tag: {content!r}")
    return body, ""


def _closed(found: str, wanted: str) -> None:
    if found != wanted:
        raise TemplateError(f"{wanted!r} expected, {found or 'the end'!r} found")


# --- expressions -------------------------------------------------------------------------

def _joined(a, b):
    if isinstance(a, str) != isinstance(b, str):
        raise TemplateError("text joins with text only")
    return a + b


def _remainder(a, b):
    if isinstance(a, str):
        raise TemplateError("texts have no remainder")
    return a % b


_OPERATORS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
    ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b, ast.Add: _joined,
    ast.Sub: lambda a, b: a - b, ast.Mod: _remainder, ast.BitOr: lambda a, b: _shown(a) + _shown(b)}
#: What ``is`` can ask; a missing key counts as undefined.
_TESTS = {
    "defined": lambda x: x is not None, "undefined": lambda x: x is None, "none": lambda x: x is None,
    "string": lambda x: isinstance(x, str), "mapping": lambda x: isinstance(x, dict), "iterable": lambda x: isinstance(x, (str, list, dict)),
    "number": lambda x: isinstance(x, (int, float)), "true": lambda x: x is True, "false": lambda x: x is False,
    "odd": lambda x: x % 2 == 1, "even": lambda x: x % 2 == 0}
_METHODS = ("strip", "lstrip", "rstrip", "startswith", "endswith", "upper", "lower", "title", "split")


def _key(held, key):
    if isinstance(held, dict):
        return held.get(key)
    if isinstance(held, (list, str)) and isinstance(key, int):
        return held[key]
    raise TemplateError(f"no key {key!r} here")


def _part(held, start, stop, step):
    if not isinstance(held, (list, str)):
        raise TemplateError("only lists and texts have slices")
    return held[start:stop:step]


def _method(name: str) -> Callable:
    def call(text, *args):
        if not isinstance(text, str):
            raise TemplateError(f"only texts have {name}()")
        return getattr(text, name)(*args)
    return call


class _Namespace(dict):
    """What ``namespace()`` makes: the only values that a template can change."""


def _refuse(message) -> None:
    raise TemplateError(_shown(message))


@dataclass
class _Compiler:
    filters: dict[str, Callable]
    names: set[str] = field(default_factory=set)

    def expression(self, node: ast.expr) -> Callable:
        """A closure for the expression; ``constant`` on it holds the value if it has no names."""
        if isinstance(node, ast.Constant):
            return _constant(node.value)
        if isinstance(node, ast.Name):
            if node.id in _WORDS:
                return _constant(_WORDS[node.id])
            if node.id not in self.names:
                raise TemplateError(f"unknown name: {node.id}")
            return lambda scope, name=node.id: scope.get(name)
        if isinstance(node, ast.BinOp) and isinstance(node.op, ast.Pow):
            return self._filtered(node)
        if isinstance(node, ast.IfExp):
            test, yes, no = map(self.expression, (node.test, node.body, node.orelse))
            return _folded(lambda scope: yes(scope) if test(scope) else no(scope), [test, yes, no])
        if isinstance(node, ast.Compare) and len(node.ops) == 1 and isinstance(node.ops[0], (ast.Is, ast.IsNot)):
            return self._test(node.left, node.comparators[0], isinstance(node.ops[0], ast.Is))
        if isinstance(node, ast.Call):
            return self._call(node)
        if isinstance(node, ast.BinOp) and type(node.op) in _OPERATORS:
            return self._apply(_OPERATORS[type(node.op)], node.left, node.right)
        if isinstance(node, ast.Compare) and len(node.ops) == 1 and type(node.ops[0]) in _OPERATORS:
            return self._apply(_OPERATORS[type(node.ops[0])], node.left, node.comparators[0])
        if isinstance(node, ast.Attribute):
            return self._apply(_key, node.value, ast.Constant(node.attr))
        if isinstance(node, ast.Subscript) and isinstance(node.slice, ast.Slice):
            ends = (node.slice.lower, node.slice.upper, node.slice.step)
            return self._apply(_part, node.value, *[end or ast.Constant(None) for end in ends])
        if isinstance(node, ast.Subscript):
            return self._apply(_key, node.value, node.slice)
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.Not, ast.USub)):
            return self._apply(operator.not_ if isinstance(node.op, ast.Not) else operator.neg, node.operand)
        if isinstance(node, ast.BoolOp):
            parts, stop = [self.expression(v) for v in node.values], isinstance(node.op, ast.Or)

            def either(scope):
                for part in parts:
                    value = part(scope)
                    if bool(value) == stop:
                        break
                return value
            return _folded(either, parts)
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    def _apply(self, function: Callable, *nodes: ast.expr) -> Callable:
        parts = [self.expression(n) for n in nodes]
        if len(parts) == 1:
            one, = parts
            return _folded(lambda scope: function(one(scope)), parts)
        return _folded(lambda scope: function(*[part(scope) for part in parts]), parts)

    def _filtered(self, node: ast.BinOp) -> Callable:
        """``text | first | second``; its stand-in groups from the right."""
        chain, rest = [], node.right
        while isinstance(rest, ast.BinOp) and isinstance(rest.op, ast.Pow):
            chain.append(rest.left)
            rest = rest.right
        chain.append(rest)
        for name in chain:
            if not isinstance(name, ast.Name) or name.id not in self.filters:
                raise TemplateError(f"unknown filter: {ast.unparse(name)}")

        def through_all(value):
            for name in chain:
                value = self.filters[name.id](value)
            return value
        return self._apply(through_all, node.left)

    def _test(self, value: ast.expr, name: ast.expr, wanted: bool) -> Callable:
        word = str(name.value).lower() if isinstance(name, ast.Constant) else getattr(name, "id", "")
        if word not in _TESTS:
            raise TemplateError(f"unknown test: {ast.unparse(name)}")
        if isinstance(value, ast.Name) and value.id not in self.names and value.id not in _WORDS:
            value = ast.Constant(None)
        return self._apply(lambda x: _TESTS[word](x) == wanted, value)

    def _call(self, node: ast.Call) -> Callable:
        named = isinstance(node.func, ast.Name) and node.func.id
        if isinstance(node.func, ast.Attribute) and node.func.attr in _METHODS and not node.keywords:
            return self._apply(_method(node.func.attr), node.func.value, *node.args)
        if named == "raise_exception" and len(node.args) == 1 and not node.keywords:
            message = self.expression(node.args[0])
            return lambda scope: _refuse(message(scope))
        if named == "namespace" and not node.args and all(k.arg for k in node.keywords):
            parts = {k.arg: self.expression(k.value) for k in node.keywords}
            return lambda scope: _Namespace({name: part(scope) for name, part in parts.items()})
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    def body(self, nodes: list) -> Callable:
        """A closure that renders the nodes; constant text is joined and dead branches are left out."""
        steps: list = []
        for node in nodes:
            step = self.node(node)
            if isinstance(step, str):
                if steps and isinstance(steps[-1], str):
                    steps[-1] += step
                elif step:
                    steps.append(step)
            elif step:
                steps.append(step)
        calls = [(lambda scope, out, text=s: out.write(text)) if isinstance(s, str) else s for s in steps]

        def render(scope, out):
            for call in calls:
                call(scope, out)
        return render

    def node(self, node) -> Callable | str | None:
        if isinstance(node, Text):
            return node.text
        if isinstance(node, Show):
            value = self.expression(node.value)
            if hasattr(value, "constant"):
                return _shown(value.constant)
            return lambda scope, out: out.write(_shown(value(scope)))
        if isinstance(node, Set):
            value = self.expression(node.value)
            if node.key:
                space = self.expression(ast.Name(node.name))

                def put(scope, out):
                    held = space(scope)
                    if not isinstance(held, _Namespace):
                        raise TemplateError(f"{node.name} is no namespace")
                    held[node.key] = value(scope)
                return put
            self.names.add(node.name)
            return lambda scope, out: scope.__setitem__(node.name, value(scope))
        if isinstance(node, Generation):
            body = self.body(node.body)

            def learned(scope, out):
                start = out.size
                body(scope, out)
                out.learned.append((start, out.size))
            return learned
        if isinstance(node, If):
            branches = []
            for test, inner in node.branches:
                test = self.expression(test)
                if not getattr(test, "constant", True):
                    continue
                branches.append((test, self.body(inner)))
                if hasattr(test, "constant"):
                    break
            if branches and hasattr(branches[0][0], "constant"):
                return branches[0][1]

            def choose(scope, out):
                for test, inner in branches:
                    if test(scope):
                        return inner(scope, out)
            return choose if branches else None
        over = self.expression(node.over)
        outside = self.names
        self.names = outside | {node.name, "loop"}
        body = self.body(node.body)
        self.names = outside

        def repeat(scope, out):
            held = over(scope)
            for i, value in enumerate(held):
                body(scope | {node.name: value, "loop": {
                    "index0": i, "index": i + 1, "first": i == 0, "last": i == len(held) - 1, "length": len(held)}}, out)
        return repeat


def _constant(value) -> Callable:
    def read(_scope):
        return value
    read.constant = value
    return read


def _folded(function: Callable, parts: list[Callable]) -> Callable:
    return _constant(function({})) if all(hasattr(p, "constant") for p in parts) else function


def _shown(value) -> str:
    return "" if value is None else str(value)


class _Output:
    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def compile_template(template: str, controls: tuple[str, ...] = CONTROLS,
                     values: dict[str, object] | None = None) -> Callable[[list[dict]], tuple[str, list]]:
    """A function from messages to their formatted text and the ranges to learn (characters, end exclusive).

    ``values`` are names that the template can read besides ``messages``, such as ``bos_token``.
    """
    values = values or {}
    filters = {"escape": lambda x: escape(_shown(x), controls), "trim": lambda x: _shown(x).strip(),
               "upper": lambda x: _shown(x).upper(), "lower": lambda x: _shown(x).lower(), "length": len}
    body = _Compiler(filters, {"messages", *values}).body(parse(template))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        body({**values, "messages": messages}, out)
        return "".join(out.parts), out.learned
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation that ``TEMPLATE`` formatted."""
    turns = [t.removesuffix("</s>").split("<t>") for t in formatted.split("<s>")[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_conversations(turns: DataFrame, template: str = TEMPLATE, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id, ``formatted`` text, and ``learned``, ranges of it under the loss.

    Messages follow ``turn_col``; equal turns follow role, then text. Repeated rows are
    messages of their own, null roles and texts are empty, and rows without an id make
    one conversation. Other columns are ignored.
    """
    compile_template(template)  # a faulty template fails before any work
    grouped = turns.groupBy(F.col(conv_col).cast("long").alias("conv")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")))).alias("messages"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                done = [render(m) for m in part.column("messages").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("conv"), pa.array([text for text, _ in done], pa.string()),
                    pa.array([[{"start": a, "end": b} for a, b in learned] for _, learned in done],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=[conv_col, "formatted", "learned"])

    return map_batches(grouped, run, f"`{conv_col}` long, formatted string, learned array<struct<start:int,end:int>>")


def summarize(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and digests of conversations, read back from their formatted text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, turns = row["formatted"], read_turns(row["formatted"])
                learned = "".join(unescape(text[r["start"]:r["end"]]) for r in row["learned"])
                rows.append({conv_col: row[conv_col], "n_turns": len(turns),
                             "turns_sha256": digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             "loss_chars": len(learned), "loss_sha256": digest(learned), "formatted_chars": len(text)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return map_batches(formatted, run, f"`{conv_col}` long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
