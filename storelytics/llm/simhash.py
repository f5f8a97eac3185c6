"""Near-duplicate detection using SimHash with a pigeonring filter (Qin and Xiao, 2018).

A fingerprint's bits are split into `m` segments that form a ring. If two fingerprints are within
Hamming distance `d`, the ring has a starting point from which the first `n` segments differ in at
most `n * d / m` bits, for every `n`. Only pairs with such a chain are compared in full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    size,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from storelytics.llm.batches import map_texts
from storelytics.llm.corpus import (
    document_key,
    pack_documents,
    materialize_to_storage,
    unpack_documents,
)
from storelytics.operators.components import connected_components
from storelytics.operators.frames import create_small_df, union_all
from storelytics.operators.skew import lookup_join
from storelytics.sources.scratch import scratch_scope

SHINGLE_SEED = 42
MAX_DISTANCE = 5
# Buckets with more fingerprints than this are split using a new ring over their free bits.
BUCKET_LIMIT = 32
_ALL_BITS = 2**64 - 1
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every occurrence of a shingle
    counts. Text shorter than a shingle is treated as one shingle, and text without words gives 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicate documents by SimHash fingerprint.

    Returns each row's `doc_id`, `key` and `fingerprint`, with its group's `component_id` and
    `first_key`. Groups are the connected components formed by linking fingerprints within Hamming
    distance `max_distance`. `component_id` is the group's smallest `doc_id`, or null if it has
    none. Texts without words are grouped like any others, and empty input returns no rows.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize_to_storage(
        documents.select("doc_id", document_key(documents), fingerprint_col)
    )
    return _groups(fingerprints, max_distance)


def _groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    min_exprs = F.min("doc_id").alias("doc_id"), F.min("key").alias("key")
    with scratch_scope() as keep:
        distinct = materialize_to_storage(
            fingerprints.groupBy("fingerprint").agg(*min_exprs)
        )
        components = connected_components(
            find_similar_pairs(distinct.select("fingerprint"), max_distance)
        )
        labelled = distinct.join(components, col("fingerprint") == col("node"), "left")
        labelled = materialize_to_storage(
            labelled.withColumn("component", coalesce("component", "fingerprint"))
        )
        representatives = labelled.groupBy("component").agg(*min_exprs)
        representatives = keep(
            materialize_to_storage(
                representatives.toDF("component", "component_id", "first_key")
            )
        )
        members = keep(labelled).select("fingerprint", "component")
    groups = lookup_join(members, representatives, "component", "fingerprint")
    return lookup_join(fingerprints, groups, "fingerprint", "key").select(
        "doc_id", "key", "fingerprint", "component_id", "first_key"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` group: the one with the smallest `doc_id`.

    After line deduplication, a near duplicate no longer resembles its source. Pass the documents
    from before that step as `originals` to group rows by their original fingerprints first. A row
    matches an original that has the same id and contains all of the row's lines.
    """

    def find_duplicate_keys(signatures: DataFrame) -> DataFrame:
        groups = _groups(signatures, max_distance)
        return groups.filter(col("key") != col("first_key")).select("key").distinct()

    with scratch_scope() as keep:
        signatures, duplicate_keys = (
            materialize_to_storage(_compute_signatures(documents, shingle_words)),
            [],
        )
        if originals is not None:
            original_signatures = _compute_signatures(originals, shingle_words)
            duplicate_keys.append(
                materialize_to_storage(
                    find_duplicate_keys(
                        materialize_to_storage(
                            _with_original_fingerprints(signatures, original_signatures)
                        )
                    )
                )
            )
            signatures = materialize_to_storage(
                signatures.drop("lines").join(duplicate_keys[0], "key", "left_anti")
            )
        duplicate_keys = keep(
            materialize_to_storage(
                union_all([*duplicate_keys, find_duplicate_keys(signatures)])
            )
        )
    return unpack_documents(
        pack_documents(documents)
        .dropDuplicates(["key"])
        .join(duplicate_keys, "key", "left_anti")
    )


def _compute_signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `doc_id`, `key`, `fingerprint` and line hashes (`lines`)."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        line_hashes = [list(map(zlib.crc32, text.split(b"\n"))) for text in encoded]
        fields = _compute_fingerprints(shingle_words, texts), pa.array(
            line_hashes, pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(fields, ["fingerprint", "lines"])

    signature_col = map_texts(
        col("text"), hash_texts, "fingerprint long, lines array<long>"
    )
    signatures = documents.select(
        "doc_id", document_key(documents), signature_col.alias("outline")
    )
    return signatures.select("doc_id", "key", "outline.*")


def _with_original_fingerprints(
    signatures: DataFrame, originals: DataFrame
) -> DataFrame:
    """Return the rows that match an original document, with that original's fingerprint."""
    original_signatures = originals.selectExpr(
        "doc_id", "fingerprint", "lines AS all_lines"
    ).distinct()
    joined = signatures.drop("fingerprint").join(original_signatures, "doc_id")
    is_line_subset = size(array_except("lines", "all_lines")) == 0
    return joined.filter(is_line_subset).select("doc_id", "key", "fingerprint")


def find_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find all pairs (`one`, `other`) of distinct fingerprints at most `max_distance` bits apart.

    Fingerprints are bucketed by the segments of a chain that must match exactly. Oversized buckets
    are split recursively on their free bits instead of being expanded into pairs. The number of
    free bits at least halves at each level, which bounds how many fingerprints a bucket can hold.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    # The initial mask is 0. Derive it from a column: a literal key would force a nested loop join.
    pending = fingerprints.select(
        "fingerprint", col("fingerprint").bitwiseAND(0).alias("agreed")
    )
    shared_masks, pairs = [0], []
    while shared_masks:
        chains = create_small_df(
            fingerprints.sparkSession,
            [
                chain
                for mask in shared_masks
                for chain in _viable_chains(mask, max_distance)
            ],
            "agreed long, fixed long, prefixes array<long>",
        )
        chains = chains.withColumn("chain", xxhash64("fixed", "prefixes"))
        bucket = xxhash64("chain", col("fingerprint").bitwiseAND(col("fixed")))
        entries = lookup_join(pending, chains, "agreed", "fingerprint").select(
            "fingerprint", "chain", "fixed", bucket.alias("bucket")
        )
        bucket_sizes = materialize_to_storage(
            entries.groupBy("bucket").count().filter("count > 1")
        )
        entries = materialize_to_storage(
            lookup_join(entries, bucket_sizes, "bucket", "fingerprint")
        )

        can_split = bit_count(bitwise_not("fixed")) > 2 * max_distance
        should_split = (col("count") > BUCKET_LIMIT) & can_split
        pairs.append(
            _pairs_in_buckets(entries.filter(~should_split), chains, max_distance)
        )
        pending = entries.filter(should_split).select(
            "fingerprint", col("fixed").alias("agreed")
        )
        shared_masks = [
            row.agreed for row in pending.select("agreed").distinct().collect()
        ]
        pending = pending.distinct()
    return union_all(pairs).distinct()


def _viable_chains(
    shared_mask: int, max_distance: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Enumerate the viable chains for fingerprints that match on the bits in `shared_mask`.

    Yields `shared_mask`, the mask of all bits that must match for the chain, and the chain's prefix
    masks. A chain covers all segments but one, so it allows one fewer differing bit.
    """
    free_bits = [1 << bit for bit in range(64) if not shared_mask >> bit & 1]
    ring_size = 2 * max_distance + 1
    ring = [
        sum(
            free_bits[
                len(free_bits) * i // ring_size : len(free_bits) * (i + 1) // ring_size
            ]
        )
        for i in range(ring_size)
    ]
    chain_length = max(ring_size - 1, 1)
    for start in range(ring_size):
        chain = [ring[(start + step) % ring_size] for step in range(chain_length)]
        for changed in combinations(range(chain_length), max(max_distance - 1, 0)):
            if all(
                count * ring_size <= (idx + 1) * max_distance
                for count, idx in enumerate(changed, 1)
            ):
                fixed_mask = shared_mask | sum(chain) - sum(
                    chain[idx] for idx in changed
                )
                yield shared_mask, _to_int64(fixed_mask), [
                    _to_int64(mask) for mask in accumulate(chain)
                ]


def _to_int64(bits: int) -> int:
    return ((bits + 2**63) & _ALL_BITS) - 2**63


def _pairs_in_buckets(
    entries: DataFrame, chains: DataFrame, max_distance: int
) -> DataFrame:
    left = entries.select("bucket", "chain", col("fingerprint").alias("one"))
    left = lookup_join(left, chains.select("chain", "prefixes"), "chain", "one")
    right = entries.select("bucket", col("fingerprint").alias("other"))
    diff_bits = col("one").bitwiseXOR(col("other"))

    def exceeds_bound(prefix: Column, idx: Column) -> Column:
        return (
            bit_count(diff_bits.bitwiseAND(prefix)) * (2 * max_distance + 1)
            > (idx + 1) * max_distance
        )

    is_candidate = (col("one") < col("other")) & (
        size(F.filter("prefixes", exceeds_bound)) == 0
    )
    is_match = when(is_candidate, bit_count(diff_bits) <= max_distance)
    return left.join(right, "bucket").filter(is_match).select("one", "other")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(
            (xxh64_intdigest(s, SHINGLE_SEED) for s in shingles), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))
