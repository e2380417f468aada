"""Detect credentials in text by regex pattern and by the names they are assigned to.

The lexer recognizes ``name = value`` in source code, shell, JSON, YAML, INI, XML and command-line
syntax, as well as setter calls and entries with a ``name`` and a ``value`` field.

A value is a concatenation of literals and previously assigned names. Value statistics propagate
forward along those references, and the score of a sensitive name propagates backward, so
``a = "..."`` followed by ``password = a`` flags the literal at its original position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from opslake.llm.batches import map_texts

# Patterns that indicate a secret in any context: (kind, regex, minimum length of its last group).
SECRET_PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]{32,})"), 32),
)
SECRET_KINDS = (*(kind for kind, _, _ in SECRET_PATTERNS), "literal", "propagated")

# Confidence that a name holds a secret, based on its snake_case suffix. The first match is used.
_NAME_WEIGHTS = (
    (
        r"(public|primary|foreign|sort|cache|partition)_key|(page|next|[be]os|pad|unk)_token",
        0.0,
    ),
    (
        r"pass(word|wd|phrase)|secret|(api|access|private|secret|signing|encryption)_?key",
        1.0,
    ),
    (r"token|credentials?|authorization|(^|_)(pwd|pass|auth|bearer)", 0.8),
    (r"(^|_)(key|salt|dsn|cookie|session_id|connection_string)", 0.5),
)
_NAME_PATTERNS = [
    (re.compile(f"({suffix})(_?\\d+|_value)?$"), weight)
    for suffix, weight in _NAME_WEIGHTS
]
_NAME_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")
_PLACEHOLDER = re.compile(
    r"(?i)(change_?me|example|redacted|undefined|required|your[_ -].*|<.*>|\{\{.*\}\}|%\(.*\)s)"
)

_ASSIGNMENT_TARGET = re.compile(
    r"""
      <(?P<element>[\w.-]++)>(?=[^<\s]++</)
    | (?m:^)[ \t]*+(?:\#define|ENV)[ \t]++(?P<directive>\w++)[ \t]++
    | (?<![\w.-])--(?P<option>\w[\w-]*+)[ ](?![-=])
    | (?<!\w)(?i:define|config|option|(?:[gs]et|put|add)\w*+)
      \(\s*+["'](?P<argument>[\w.:-]++)["'][ \t]*+,\s*+(?:default=)?(?!\w++\s*+[:=])
    | (?<!\w)(?P<setter>[Ss]et[A-Z_]\w*+)\(\s*+(?!\w++\s*+[:=])
    | (?<![\w.-])(?i:name|key)["']?[ \t]*+[:=][ \t]*+["']?(?P<entry>[\w.-]++)["']?[,\s]++
      ["']?(?i:value)["']?[ \t]*+[:=][ \t]*+
    | (?<![\w.-])-{0,2}(?P<name>[^\W\d][\w.-]*+)["']?\]?[ \t]*+
      (?::[ \t]*+&?(?i:str|string|bytes|final)[ \t]*+(?==))?
      (?::=|=>|\+=|=(?!=)|:(?![:/]))[ \t]*+
    """,
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""
      \(?[bfru]{0,2}(?P<quote>"{3}|'{3})(?P<block>(?s:.*?))(?P=quote)
    | \(?[bfru]{0,2}(?P<mark>["'`])(?P<quoted>(?:\\.|(?!(?P=mark))[^\\\n])*+)(?P=mark)
    | [|>][+-]?[ \t]*+\r?\n(?P<indent>[ ]++)(?P<indented>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]*+)*+)
    | (?P<bare>(?:\$\{\w++\}|(?!&\w++=)[^\s"'`,;(){}\[\]<>])++)(?![(\[])
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\|\||\.(?=[ \t]))\s*+|[ \t]++(?=["'])""")
_VARIABLE = re.compile(r"\$\{([\w.]+)\}|\$([A-Za-z_]\w*)|\{([A-Za-z_]\w*)\}")

# Matches every text that contains a secret pattern or an assignment, so the rest can be skipped.
_PREFILTER_PATTERN = r"[:=]|\w\(|</|--\pL|--[\d_]|#define|ENV[ \t]|AKIA|[0-9a-f]{32}"

_SECRETS_TYPE = "array<struct<kind string, start long, end long, name string, score double, match_start long>>"


class Secret(NamedTuple):
    """A secret at code points ``start`` to ``end`` (exclusive), and the name it was assigned to.

    The full match begins at ``match_start``: the keyword of an ``assign``, otherwise ``start``.
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def scan_secrets(docs: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row, in a single pass without a shuffle.

    Secrets have the fields of :class:`Secret` and are sorted by start, then in ``SECRET_KINDS``
    order. Pattern matches score 1 and may overlap. A literal is included if it scores at least
    ``min_score`` and no pattern match has the same span. Null and empty texts have no secrets. Rows
    are scanned independently, so null and duplicate ids are preserved.
    """

    def scan_batch(texts: pa.StringArray) -> list:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
        )
        return [
            [
                find_secrets(text, min_score) if text else []
                for text in prefiltered.to_pylist()
            ]
        ]

    return map_texts(docs, scan_batch, f"secrets {_SECRETS_TYPE}")


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", *, min_score: float = 0.5
) -> DataFrame:
    """Replace each contiguous span of secrets with ``mask``. Null texts become empty strings."""

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for secret in find_secrets(text, min_score):
            if secret.start > cursor or not parts:
                parts += [text[cursor : secret.start], mask]
            cursor = max(cursor, secret.end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.StringArray) -> list:
        return [list(map(redact_text, texts.to_pylist()))]

    return map_texts(docs, redact_batch, "text string", docs.columns)


def find_secrets(text: str, min_score: float = 0.5) -> list[Secret]:
    """Return the secrets found in a single text."""
    secrets = [
        Secret(kind, *match.span(pattern.groups), None, 1.0, match.start())
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    seen_spans = {(secret.start, secret.end) for secret in secrets}
    for secret in _score_literals(text):
        if secret.score >= min_score and (secret.start, secret.end) not in seen_spans:
            seen_spans.add((secret.start, secret.end))
            secrets.append(secret)
    return sorted(
        secrets,
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


@dataclass
class _Assignment:
    """A parsed assignment: its name, literals, referenced assignments and value statistics."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[_Assignment] = field(default_factory=list)
    characters: set[str] = field(default_factory=set)
    length: float = 0.0
    quoted: bool = False
    inherited: tuple[float, str] = (0.0, "")

    def add_literal(self, text: str, start: int, end: int, quoted: bool) -> None:
        if start < end and not _PLACEHOLDER.fullmatch(text, start, end):
            self.literals.append((start, end))
            self.characters.update(text[start:end])
            self.length += end - start
            self.quoted |= quoted

    def add_source(self, source: _Assignment) -> None:
        self.sources.append(source)
        self.characters |= source.characters
        self.length += source.length
        self.quoted |= source.quoted

    def score(self) -> float:
        """Return the name's weight, discounted if the value looks like natural language."""
        if self.length < 6 or len(self.characters) < 4:
            return 0.0
        snake_case_name = _NAME_WORD_BOUNDARY.sub("_", self.name).lower()
        weight = next(
            (
                weight
                for pattern, weight in _NAME_PATTERNS
                if pattern.search(snake_case_name)
            ),
            0.0,
        )
        looks_like_prose = " " in self.characters or all(
            c.isalpha() or c in "._-!?" for c in self.characters
        )
        return weight * ((0.7 if self.quoted else 0.3) if looks_like_prose else 1.0)


def _score_literals(text: str) -> Iterator[Secret]:
    """Yield a scored secret candidate for each assigned literal.

    References only point backward, so one reverse pass propagates every score to its sources.
    """
    for assignment in reversed(list(_parse_assignments(text, 0, len(text), {}))):
        direct_score = assignment.score()
        is_direct = direct_score >= assignment.inherited[0]
        score, name = (
            (direct_score, assignment.name) if is_direct else assignment.inherited
        )
        for source in assignment.sources:
            source.inherited = max(source.inherited, (score, name))
        for start, end in assignment.literals:
            yield Secret(
                "literal" if is_direct else "propagated", start, end, name, score, start
            )


def _parse_assignments(
    text: str,
    start: int,
    end: int,
    symbols: dict[str, _Assignment],
    nested: bool = False,
) -> Iterator[_Assignment]:
    """Yield each assignment in ``text[start:end]``, followed by those nested in its literals."""
    while target := _ASSIGNMENT_TARGET.search(text, start, end):
        assignment = _Assignment(target[target.lastgroup])
        # Calls do not bind variables, and their unquoted arguments are never literals.
        is_call = target.lastgroup in ("argument", "setter")
        if target[0].rstrip().endswith("+=") and assignment.name in symbols:
            assignment.add_source(symbols[assignment.name])
        operands = list(_iter_operands(text, target.end(), end))
        for operand in operands:
            if not (is_call and operand["bare"]) or operand["bare"] in symbols:
                _read_operand(assignment, operand, symbols)
        if not is_call:
            symbols[assignment.name] = assignment
        yield assignment

        start = operands[-1].end() if operands else target.end()
        # The last quote may be an apostrophe, so resume the outer scan inside that operand.
        if operands and operands[-1].lastgroup in ("quoted", "block"):
            start = operands.pop().start()
        for operand in () if nested else operands:
            if not operand["bare"]:
                yield from _parse_assignments(
                    text, *operand.span(operand.lastgroup), symbols, True
                )


def _iter_operands(text: str, start: int, end: int) -> Iterator[re.Match]:
    """Yield the operands of the concatenation that begins at ``start``."""
    while operand := _OPERAND.match(text, start, end):
        yield operand
        if not (operator := _CONCAT_OPERATOR.match(text, operand.end(), end)):
            return
        start = operator.end()


def _read_operand(
    assignment: _Assignment, operand: re.Match, symbols: dict[str, _Assignment]
) -> None:
    if operand["bare"] in symbols:
        assignment.add_source(symbols[operand["bare"]])
        return
    text, quoted = operand.string, not operand["bare"]
    start, end = operand_span = operand.span(operand.lastgroup)
    for variable in _VARIABLE.finditer(text, start, end):
        source = symbols.get(variable[variable.lastindex])
        # An unresolved "$word" inside a value is treated as part of the literal.
        if source or variable[1] or variable.span() == operand_span:
            assignment.add_literal(text, start, variable.start(), quoted)
            start = variable.end()
        if source:
            assignment.add_source(source)
    assignment.add_literal(text, start, end, quoted)
