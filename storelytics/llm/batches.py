"""Whole texts as NumPy arrays inside a task, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
# Every row counts this much beyond its text, which bounds the rows of a slice too.
ROW_BYTES = 1024
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}"
)
T = TypeVar("T")


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most `limit`. A larger item stands alone."""
    before, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(before, before[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of batches that hold about `limit` bytes of `text`, with those texts, never null."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        for rows in runs(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit):
            yield batch[rows], texts[rows]


def cache_per_worker(
    build: Callable[[object], T], definition: object
) -> Callable[[], T]:
    """A function that gives a task `build(definition)`, made once for all tasks of a process."""
    # A worker process keeps its copy of a broadcast value from one task to the next.
    shipped = SparkSession.active().sparkContext.broadcast({"definition": definition})

    def built() -> T:
        if "built" not in shipped.value:
            shipped.value["built"] = build(shipped.value["definition"])
        return shipped.value["built"]

    return built


def map_texts(
    text: Column, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """A column that `compute` derives from slices of texts, with null texts as empty ones."""

    @arrow_udf(result_type)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": column}) for column in columns)
        return (compute(texts) for _, texts in iter_text_slices(batches))

    return apply(text)


def map_tuples(
    rows: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Stream each partition's rows, as tuples, through a generator of narrow rows."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while some := list(islice(results, SLICE_BYTES // ROW_BYTES)):
            yield pa.record_batch(list(zip(*some)), schema=schema)

    return rows.mapInArrow(apply, columns)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts laid end to end, and the offsets of the texts among them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """UTF-8 bytes cut into strings at the offsets."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts laid end to end, and the offsets of the texts among them."""
    joined = str(utf8_bytes(texts)[0], "utf-8")
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def characters_up_to(points: np.ndarray) -> np.ndarray:
    """Every character up to the highest of `points`, from which to build lookup tables."""
    return np.arange(int(points.max(initial=127)) + 1, dtype=np.uint32).view("U1")


def wrap_texts(texts: pa.Array, before: str, after: str) -> pa.Array:
    """Each text between two constant strings."""
    before, after, nothing = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts, after, nothing)


class TokenizedTexts(NamedTuple):
    """The words of several texts. Text `i` has `terms[offsets[i]:offsets[i + 1]]`."""

    terms: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each term, a text that has it and how often, ordered by term and then text."""
        texts = len(self.offsets) - 1
        pairs = self.terms.astype(np.int64) * texts + parent_indices(self.offsets)
        pairs, counts = np.unique(pairs, return_counts=True)
        return *np.divmod(pairs, texts), counts


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The lower-cased runs of letters, digits and combining marks of any script.

    In scripts that don't mark where words end, each character with its marks counts as a word.
    """
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    texts = pc.replace_substring_regex(texts, rf"[{_UNSPACED_SCRIPTS}]\pM*", r" \0 ")
    data, offsets = utf8_bytes(wrap_texts(pc.utf8_lower(texts), "", " "))
    in_word = _IS_WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    words = strings_from_bytes(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(), np.searchsorted(starts, offsets), words.dictionary
    )


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Where each word stands in the vocabulary, or -1."""
    return pc.index_in(words.cast(vocabulary.type), vocabulary).fill_null(-1).to_numpy()
