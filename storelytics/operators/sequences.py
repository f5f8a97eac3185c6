"""Sequential pattern mining by prefix growth (PrefixSpan; Pei et al., 2001)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from storelytics.operators.frames import union_all
from storelytics.operators.skew import lookup_join
from storelytics.sources.scratch import materialize, materialize_measuring


class FrequentSequences(NamedTuple):
    """Frequent sequences, each identified by its `path` of space-separated item IDs.

    `paths` has each sequence's support (`followers`) and the support of its prefix without the last
    item (`parent_followers`). `steps` has one row per path and supporting timeline, with the times
    of the last item (`time`) and the one before it (`previous`). For a single-item path,
    `parent_followers` and `previous` are null.
    """

    paths: DataFrame
    steps: DataFrame


def find_frequent_sequences(
    timelines: DataFrame, min_support: int
) -> FrequentSequences:
    """Find all sequences that occur in strict time order in at least `min_support` timelines.

    Each row of `timelines` has `events`: an array of `time` and integer `item` structs with no
    repeated items. Each timeline that supports a frequent sequence keeps its later events and
    extends the sequence by each of them. Timelines stay in their partitions regardless of skew.
    Only counts are shuffled, as long as the frequent sequences of each length can be broadcast.
    """
    projected = timelines.selectExpr("string(NULL) AS path", "NULL AS time", "events")
    levels, steps = [], []
    while True:
        candidates = projected.selectExpr(
            "path AS parent", "time AS previous", "events", "inline(events)"
        ).withColumn("path", concat_ws(" ", "parent", "item"))
        frequent, metrics = materialize_measuring(
            candidates.groupBy("parent", "path")
            .count()
            .filter(col("count") >= min_support),
            paths=count("*"),
        )
        if levels and not metrics["paths"]:
            break
        later_events = F.filter("events", lambda event: event.time > col("time")).alias(
            "events"
        )
        previous_time = col("previous").cast(candidates.schema["time"].dataType)
        matches = lookup_join(
            candidates, frequent.select("path"), "path", "events", "left_semi"
        )
        projected = materialize(
            matches.select("path", previous_time, "time", later_events)
        )
        levels.append(frequent.withColumnRenamed("count", "followers"))
        steps.append(projected.drop("events"))

    paths = union_all(levels)
    parents = paths.selectExpr("path AS parent", "followers AS parent_followers")
    return FrequentSequences(
        paths.join(parents, "parent", "left").drop("parent"), union_all(steps)
    )
