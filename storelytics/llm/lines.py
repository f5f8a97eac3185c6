"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are found by hash and near duplicates by `edit_join`. No Python runs on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    inline,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from storelytics.llm.corpus import (
    document_key,
    pack_documents,
    materialize_to_storage,
    unpack_documents,
)
from storelytics.llm.edit_join import (
    find_bucket_collisions,
    probed_buckets,
    find_near_duplicate_lines,
)
from storelytics.llm.expressions import let
from storelytics.sources.scratch import scratch_scope


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 2, min_fuzzy_length: int = 24
) -> DataFrame:
    """Remove duplicate lines from each document's `text` and add a `removed_lines` count.

    A line is removed if an earlier line equals it, or if both have at least `min_fuzzy_length` code
    points and an edit distance of at most `max_edits`. This applies even if the earlier line is
    itself removed. Lines are ordered by `doc_id` (nulls last), then text hash, then position.

    Lines are split on "\\n" and compared without normalization. Blank lines are always kept, a null
    text stays null, and a text with every line removed becomes empty. Rows with the same ID and
    text are treated as one document and get the same result.
    """
    with scratch_scope() as retain:
        distinct_lines = materialize_to_storage(
            _first_occurrences(documents, max_edits, min_fuzzy_length)
        )
        candidates = _join_line_text(
            materialize_to_storage(_find_candidate_lines(distinct_lines, max_edits)),
            documents,
        )
        retained_lines = distinct_lines.join(
            find_near_duplicate_lines(candidates, max_edits), "place", "left_anti"
        )
        retained_lines = retained_lines.groupBy("place.key").agg(
            collect_list("place.number").alias("staying")
        )
        retained_lines = retain(materialize_to_storage(retained_lines))

    joined = pack_documents(documents).join(retained_lines, "key", "left")
    rewritten = let(
        split("row.text", "\n"), lambda lines: _rebuild_text(lines, col("staying"))
    )
    return unpack_documents(
        joined.withColumn("rewritten", rewritten),
        text=col("rewritten.text"),
        removed_lines=coalesce("rewritten.removed", lit(0)).cast("long"),
    )


def _rebuild_text(lines: Column, retained_indices: Column) -> Column:
    """Rebuild `text` from the blank and retained lines, and count the lines `removed`."""

    def build_result(indices: Column) -> Column:
        text = array_join(transform(indices, lambda index: lines[index]), "\n")
        removed = array_size(lines) - array_size(indices)
        return struct(text.alias("text"), removed.alias("removed"))

    blank_indices = array_compact(
        transform(lines, lambda line, i: when(_is_blank(line), i))
    )
    return let(
        sort_array(concat(blank_indices, coalesce(retained_indices, array()))),
        build_result,
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"[^ \t\r]")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its document key and line number in `place`."""
    keyed = documents.select(document_key(documents), "text")
    lines = keyed.select("key", posexplode(split("text", "\n")).alias("number", "line"))
    return lines.filter(~_is_blank(col("line"))).select(
        struct("key", "number").alias("place"), "line"
    )


def _first_occurrences(
    documents: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each distinct line's first `place` and its `probes`, shuffling hashes, not text."""
    line, length = col("line"), col("length")
    hashed = (
        _explode_lines(documents)
        .withColumn("length", F.length(line))
        .select(
            "place",
            xxhash64(line).alias("digest"),
            xxhash64(length, line).alias("second_digest"),
            when(length >= min_length, probed_buckets(line, length, max_edits)).alias(
                "probes"
            ),
        )
    )
    agg_exprs = F.min("place").alias("place"), first("probes").alias("probes")
    return (
        hashed.groupBy("digest", "second_digest")
        .agg(*agg_exprs)
        .select("place", "probes")
    )


def _find_candidate_lines(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `key`, `number` and `buckets` of the few lines with a bucket collision."""
    probes = posexplode("probes").alias("probe", "bucket")
    entries = distinct_lines.select("place.key.*", "place.number", probes)
    entries = entries.withColumn("indexed", col("probe") <= max_edits).drop("probe")
    collisions = find_bucket_collisions(entries, spread_by=F.hash("digest", "number"))
    buckets = collect_list(struct("bucket", "indexed", "probing", "members")).alias(
        "buckets"
    )
    return collisions.groupBy(struct("id", "digest").alias("key"), "number").agg(
        buckets
    )


def _join_line_text(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Join candidates to their documents, returning `place`, `buckets` and the `line` text."""
    candidate_list = collect_list(struct("number", "buckets")).alias("wanted")
    # Both sides grow with the corpus. A shuffle hash join built on the smaller side avoids
    # sorting the texts.
    doc_candidates = candidates.groupBy("key").agg(candidate_list).hint("shuffle_hash")
    texts = documents.select(document_key(documents), "text").join(
        doc_candidates, "key"
    )
    candidate_lines = texts.select("key", split("text", "\n").alias("lines"), "wanted")
    candidate_lines = candidate_lines.select("key", "lines", inline("wanted"))
    line = col("lines")[col("number")].alias("line")
    location = struct("key", "number").alias("place")
    return candidate_lines.select(location, "buckets", line).dropDuplicates(["place"])
