"""Edit distance self-join for finding near-duplicate lines (Li, Deng, Wang and Feng, 2011).

Each line is split into `edits + 1` segments, so any similar line contains one of them unchanged at
a nearby offset. Lines are `indexed` in one `bucket` per segment, and probe the buckets that could
contain similar lines. Only built-in Spark SQL functions are used.

Lines generated from the same template skew into one hot bucket. Hot buckets are split repeatedly on
segments of the text their lines don't share, for as long as that reduces cost. The remaining
candidates are compared in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    overlay,
    pmod,
    posexplode,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from storelytics.llm.corpus import materialize_to_storage
from storelytics.llm.edit_distance import (
    common_prefix_length,
    ngram_parity_sketch,
    may_be_within_edits,
    within_edits,
)
from storelytics.operators.frames import union_all
from storelytics.operators.skew import detect_hot_keys, lookup_join, get_join_salt_plan
from storelytics.session import shuffle_partitions

# A bucket with more lines than this is hot. Also the approximate number of lines per tile side.
TILE_LINES = 512
# Accept a split that raises cost by up to this factor, as shorter remainders may be more selective.
_MAX_WORK_RATIO = 1.25
_ENTRY_COLUMNS = ["place", "bucket", "indexed", "probing", "members"]


def probed_buckets(line: Column, length: Column, edits: int) -> Column:
    """Return the buckets that a line probes. The line is indexed in the first `edits + 1`."""
    return array_distinct(
        _initial_probes(line, length, edits, lambda bucket, start, size: bucket)
    )


def find_bucket_collisions(entries: DataFrame, spread_by: Column) -> DataFrame:
    """Return the entries that share a `bucket`, with its `probing` and indexed `members` counts."""
    return _join_buckets(
        entries, materialize_to_storage(_shared_buckets(entries, "bucket")), spread_by
    )


def find_near_duplicate_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Return the `place` of each `line` within edit distance `edits` of an earlier line.

    `buckets` lists the line's entries from `find_bucket_collisions`. The first pass compares every
    line against one tile per bucket. This fully covers normal buckets and resolves most of a large
    near-duplicate cluster. Only unmatched lines go on to the other tiles.
    """
    prefilter_cols = {
        "length": F.length("line"),
        "sketch": ngram_parity_sketch(col("line")),
    }
    lines = materialize_to_storage(lines.withColumns(prefilter_cols))
    entries = lines.select("*", inline("buckets")).drop("buckets")
    is_hot = col("members") > TILE_LINES
    if entries.filter(is_hot).isEmpty():
        return materialize_to_storage(
            _matched(entries, entries, edits, every_tile=False)
        )

    rebucketed = _split_hot_buckets(entries.filter(is_hot), edits).join(
        lines.drop("buckets"), "place"
    )
    entries = entries.filter(~is_hot).unionByName(rebucketed)
    first_pass_matches = materialize_to_storage(
        _matched(entries, entries, edits, every_tile=False).distinct()
    )

    hot_entries = materialize_to_storage(rebucketed.filter(is_hot).drop("probing"))
    unmatched = hot_entries.join(first_pass_matches, "place", "left_anti")
    probe_counts = materialize_to_storage(
        unmatched.groupBy("bucket").agg(count("*").alias("probing"))
    )
    salt_plan = get_join_salt_plan(hot_entries, probe_counts, "bucket")
    probes = lookup_join(unmatched, probe_counts, "bucket", "place", salting=salt_plan)
    members = lookup_join(
        hot_entries, probe_counts, "bucket", "place", salting=salt_plan
    )
    return first_pass_matches.union(
        materialize_to_storage(_matched(probes, members, edits, every_tile=True))
    )


def _segment_probes(
    text: Column,
    length: Column,
    edits: int,
    bin_width: int,
    scope: Column,
    make_probe: Callable,
) -> Column:
    """Return `make_probe(bucket, start, size)` for each probe of a text, its own segments first.

    A bucket is keyed by length bin, segment index and segment text. Some unchanged segment `i` has
    at most `i` edits before it and `edits - i` after it. Early segments are therefore anchored to
    the start of the text and late ones to its end, which bounds how far each can shift.
    """

    def build_probes(bin_start: Column) -> Column:
        size = floor(bin_start / (edits + 1)).cast("int")
        probe_exprs = []
        for shift in sorted(range(-edits, edits + 1), key=abs):
            for segment in range(abs(shift), edits + 1 - abs(shift)):
                from_end = length - size * (edits + 1 - segment)
                start = (size * segment if 2 * segment <= edits else from_end) + (
                    shift + 1
                )
                bucket = xxhash64(
                    scope, bin_start, lit(segment), text.substr(start, size)
                )
                probe_exprs.append(make_probe(bucket, start, size))
        return array(*probe_exprs)

    lengths = [length + delta for delta in (0, -edits, edits)]
    own_bin, *other_bins = [n - pmod(n, lit(bin_width)) for n in lengths]
    adjacent_probes = [
        when(other != own_bin, build_probes(other)).otherwise(array())
        for other in other_bins
    ]
    return concat(build_probes(own_bin), *adjacent_probes)


def _initial_probes(
    line: Column, length: Column, edits: int, make_probe: Callable
) -> Column:
    """Build top-level probes, with length bins wide enough that half of all lines probe only one."""
    return _segment_probes(line, length, edits, max(4 * edits, 1), lit(0), make_probe)


def _segment_struct(bucket: Column, start: Column, size: Column) -> Column:
    return struct(bucket.alias("bucket"), start.alias("start"), size.alias("size"))


def _shared_buckets(entries: DataFrame, *keys: str) -> DataFrame:
    count_exprs = count("*").alias("probing"), count_if("indexed").alias("members")
    return (
        entries.groupBy(*keys).agg(*count_exprs).filter("probing > 1 AND members > 0")
    )


def _join_buckets(
    entries: DataFrame, buckets: DataFrame, spread_by: Column
) -> DataFrame:
    (salt_plan,) = detect_hot_keys(entries, "bucket")
    # Both sides grow with the corpus. A shuffle hash join on the smaller one avoids sorting entries.
    buckets = buckets.select("bucket", "probing", "members").hint("shuffle_hash")
    entries = entries.withColumn("spread", spread_by)
    return lookup_join(entries, buckets, "bucket", "spread", salting=salt_plan).drop(
        "spread"
    )


def _split_hot_buckets(hot_entries: DataFrame, edits: int) -> DataFrame:
    """Split hot buckets into smaller ones such that every similar pair still shares a bucket.

    Removing a segment that two lines have at the same position doesn't increase their distance. The
    first split is allowed to cost more, as it separates out the outliers that mask how much text
    the other lines share.
    """
    probes = _initial_probes(col("line"), col("length"), edits, _segment_struct)
    bucket_probes = F.filter(probes, lambda probe: probe.bucket == col("bucket"))
    hot_entries = hot_entries.select(
        *_ENTRY_COLUMNS,
        col("line").alias("text"),
        explode(bucket_probes).alias("probe"),
    )
    cost = col("probing").cast("double") * (col("members") + TILE_LINES)
    is_hot = col("members") > TILE_LINES
    max_cost_ratio = edits + 0.5
    results = []
    while not hot_entries.isEmpty():
        remainder = overlay("text", lit(""), "probe.start", "probe.size")
        trimmed = _strip_common_affixes(
            materialize_to_storage(
                hot_entries.select(*_ENTRY_COLUMNS, remainder.alias("text"))
            )
        )
        trimmed = materialize_to_storage(
            trimmed.withColumn("core", xxhash64("place", "bucket", "text"))
        )

        text = col("text")
        parent = col("bucket").alias("parent")
        probes = _segment_probes(
            text, F.length(text), edits, edits + 1, col("bucket"), _segment_struct
        )
        child_entries = trimmed.select(
            "*", posexplode(probes).alias("number", "probe")
        ).select(
            *("place", "core", "probe", "probe.bucket", parent),
            (max_cost_ratio * cost).alias("allowed"),
            (col("indexed") & (col("number") <= edits)).alias("indexed"),
        )
        child_buckets = materialize_to_storage(
            _shared_buckets(child_entries, "parent", "allowed", "bucket")
        )
        split_costs = child_buckets.groupBy("parent", "allowed").agg(
            F.sum(cost).alias("work")
        )
        unsplit_parents = materialize_to_storage(
            split_costs.filter("work > allowed").select("parent")
        )
        accepted_buckets = lookup_join(
            child_buckets, unsplit_parents, "parent", "bucket", "left_anti"
        )
        child_entries = materialize_to_storage(
            _join_buckets(child_entries, accepted_buckets, col("core"))
        )

        results.append(
            lookup_join(
                trimmed, unsplit_parents.toDF("bucket"), "bucket", "core", "left_semi"
            )
        )
        results.append(child_entries.filter(~is_hot))
        texts = trimmed.select("place", "core", "text").distinct()
        hot_entries = child_entries.filter(is_hot).join(texts, ["place", "core"])
        max_cost_ratio = _MAX_WORK_RATIO
    return union_all(entries.select(_ENTRY_COLUMNS) for entries in results)


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to every `text` in each bucket."""
    text = col("text")
    reversed_text = reverse("text")
    affixes = entries.groupBy("bucket").agg(
        F.min(text).alias("lowest"),
        F.max(text).alias("highest"),
        F.min(reversed_text).alias("lowest_backwards"),
        F.max(reversed_text).alias("highest_backwards"),
        F.min(F.length(text)).alias("shortest"),
    )
    prefix_len = common_prefix_length(col("lowest"), col("highest"))
    suffix_len = common_prefix_length(col("lowest_backwards"), col("highest_backwards"))
    affixes = affixes.select(
        "bucket",
        prefix_len.alias("head"),
        least(prefix_len + suffix_len, "shortest").alias("both"),
    )
    trimmed_text = text.substr(col("head") + 1, F.length(text) - col("both"))
    return lookup_join(
        entries, materialize_to_storage(affixes), "bucket", "place"
    ).select(*_ENTRY_COLUMNS, trimmed_text.alias("text"))


def _matched(
    probes: DataFrame, entries: DataFrame, edits: int, every_tile: bool
) -> DataFrame:
    """Return the `place` of each probe that matches a similar earlier line.

    A bucket's members are hashed into tile columns, and a probe is compared against one column, or
    all of them if `every_tile` is set. A column's probes are hashed into tile rows, and its members
    are replicated to each row. The semi join stops at the first match.
    """

    def assign_salt(num_salts: Column, seed: int) -> Column:
        return pmod(xxhash64(lit(seed), "place"), num_salts)

    def explode_salts(num_salts: Column) -> Column:
        return explode(sequence(lit(0), num_salts - 1))

    num_columns = ceil(col("members") / TILE_LINES)
    num_rows = ceil(col("probing") / TILE_LINES / (1 if every_tile else num_columns))
    probes = probes.withColumn(
        "column",
        explode_salts(num_columns) if every_tile else assign_salt(num_columns, 0),
    )
    probes = probes.withColumn("row", assign_salt(num_rows, 1)).alias("late")
    tile_keys = ["bucket", "row", "column"]
    num_partitions = shuffle_partitions(entries.sparkSession)
    index = entries.filter("indexed").withColumn("column", assign_salt(num_columns, 0))
    index = (
        index.withColumn("row", explode_salts(num_rows))
        .repartition(num_partitions, *tile_keys)
        .alias("early")
    )

    is_candidate = (
        (F.abs(col("early.length") - col("late.length")) <= edits)
        & may_be_within_edits(col("early.sketch"), col("late.sketch"), edits)
        & (col("early.place") < col("late.place"))
    )
    is_similar = when(
        is_candidate, within_edits(col("early.line"), col("late.line"), edits)
    )
    same_tile = [col(f"early.{name}") == col(f"late.{name}") for name in tile_keys]
    return probes.join(index, [*same_tile, is_similar], "left_semi").select("place")
