"""Format conversations as training text that is verified to round-trip to the same turns.

Each turn is first rendered unescaped and parsed back. If the round trip fails because its content
collides with the template's markers, progressively stronger escaping is applied until it succeeds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, product
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

ESCAPE = "\\"
ROLE_LABELS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
# Start a new output row once the current one reaches this many characters.
PART_CHARS = 1 << 20

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A parsed turn, with the start and end offsets of its escaped text in the formatted text."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renderer and parser for the grammar `(opener role separator text closer "\\n")*`.

    A backslash escapes the next character. Openers and closers must be escaped in both role and
    text, and separators in the role. A role listed in `labels` is rendered as its label.
    """

    def __init__(
        self,
        opener: str = "### ",
        separator: str = ": ",
        closer: str = "</turn>",
        labels: Mapping[str, str] = ROLE_LABELS,
    ):
        if not all(
            marker and ESCAPE not in marker for marker in (opener, separator, closer)
        ):
            raise ValueError("a template's markers can't be empty or hold a backslash")
        self.opener = opener
        self.separator = separator
        self.closer = closer
        self.labels = dict(labels)
        self._roles = {label: role for role, label in labels.items()}
        self._text_stops = re.compile(
            "|".join(map(re.escape, (ESCAPE, closer, opener)))
        )
        self._role_stops = re.compile(
            f"{re.escape(separator)}|{self._text_stops.pattern}"
        )

    def render(self, role: str, text: str) -> str:
        """Render a turn with the least escaping needed to round-trip exactly."""
        role_candidates = [self.labels.get(role, role), _escape_all(role)]
        escape_funcs = str, partial(_escape_delimiters, self._text_stops), _escape_all
        for escape, label in product(escape_funcs, role_candidates):
            rendered = (
                f"{self.opener}{label}{self.separator}{escape(text)}{self.closer}\n"
            )
            if self.recovers(rendered, [(role, text)]):
                return rendered
        raise ValueError("the template's markers are ambiguous")

    def recovers(self, formatted: str, turns: list[tuple[str, str]]) -> bool:
        """Return whether `formatted` parses to exactly the given (role, text) pairs."""
        try:
            return [(turn.role, turn.text) for turn in self.parse(formatted)] == turns
        except ValueError:
            return False

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Yield the parsed turns in order. Raise ValueError on malformed input."""
        pos = 0
        while pos < len(formatted):
            role_start = _consume_marker(formatted, pos, self.opener)
            role_end = _find_next_delimiter(formatted, role_start, self._role_stops)
            start = _consume_marker(formatted, role_end, self.separator)
            end = _find_next_delimiter(formatted, start, self._text_stops)
            pos = _consume_marker(formatted, end, self.closer + "\n")
            label = formatted[role_start:role_end]
            role = self._roles.get(label, unescape(label))
            yield Turn(role, unescape(formatted[start:end]), start, end)


def unescape(content: str) -> str:
    """Remove backslash escapes from `content`."""
    return re.sub(r"(?s)\\(.)", r"\1", content) if ESCAPE in content else content


def _escape_delimiters(stops: re.Pattern, content: str) -> str:
    return re.sub(f"(?={stops.pattern})", r"\\", content)


def _escape_all(content: str) -> str:
    return "".join(ESCAPE + character for character in content)


def _consume_marker(formatted: str, pos: int, marker: str) -> int:
    if not formatted.startswith(marker, pos):
        raise ValueError(f"expected {marker!r} at character {pos}")
    return pos + len(marker)


def _find_next_delimiter(formatted: str, pos: int, stops: re.Pattern) -> int:
    while (match := stops.search(formatted, pos)) and match[0] == ESCAPE:
        pos = match.end() + 1
    return match.start() if match else len(formatted)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    section_turns: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into `text` with its `loss_spans`.

    The spans are code point offsets covering the text of `trained_role`. A conversation normally
    produces one row. To bound task and row size, each range of `section_turns` turn numbers forms
    its own `section`, and very long sections are split at turn boundaries into numbered `part`s.

    Null roles and texts become empty strings. Turns with a null number come last, in a null
    section. Ties are ordered by role and then text, duplicate rows are kept as repeated turns, and
    rows with a null `conv_id` form one conversation. Other columns are dropped, and empty input
    produces no rows.
    """
    section = call_function("div", col("turn").cast("long"), lit(section_turns))
    sorted_df = (
        turns.select(
            col("conv_id").cast("long"),
            section.alias("section"),
            "turn",
            *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    return _map_rows(
        sorted_df, partial(_format_sections, template, trained_role), _FORMATTED_SCHEMA
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` and return counts and checksums per `conv_id`.

    `turns_sha256` hashes the role, a newline, the text and a newline for all `n_turns` turns.
    `loss_chars` and `loss_sha256` cover the unescaped text within the loss spans. SHA-256 is
    sequential, so a single task streams through all parts of a conversation, one at a time.
    """
    sorted_df = (
        formatted.select(*_FORMATTED_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
    )
    return _map_rows(
        sorted_df, partial(_digest_conversations, template), _DIGEST_SCHEMA
    )


def _format_sections(
    template: ChatTemplate, trained_role: str, rows: Iterable[dict]
) -> Iterator[dict]:
    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        for part_idx, part in enumerate(_chunk_rows(turns)):
            source_turns = [(turn["role"], turn["text"]) for turn in part]
            text = "".join(template.render(*turn) for turn in source_turns)
            parsed = list(template.parse(text))
            if [(turn.role, turn.text) for turn in parsed] != source_turns:
                raise ValueError(
                    f"conversation {conv_id} doesn't read back under this template"
                )
            spans = [
                (turn.start, turn.end) for turn in parsed if turn.role == trained_role
            ]
            yield dict(
                zip(_FORMATTED_SCHEMA.names, (conv_id, section, part_idx, text, spans))
            )


def _digest_conversations(
    template: ChatTemplate, rows: Iterable[dict]
) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for turn in template.parse(part["text"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                span_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(span_text.encode())
                counts["loss_chars"] += len(span_text)
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **counts, **digests}


def _chunk_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group consecutive rows into chunks of about `PART_CHARS`, counting a per-row overhead."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row.get("text", "")) + 64
        if size >= PART_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _map_rows(rows: DataFrame, transform: partial, schema: pa.Schema) -> DataFrame:
    """Stream each partition's rows through the `transform` generator using `mapInArrow`."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        return (
            pa.RecordBatch.from_pylist(chunk, schema) for chunk in _chunk_rows(results)
        )

    return rows.mapInArrow(map_partition, from_arrow_schema(schema))
