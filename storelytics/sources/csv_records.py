"""Split CSV files of any size into records in parallel, with support for multi-line values.

Whether a line break ends a record depends on every preceding quote, which is why Spark reads such
a file in a single task. However, the only state a line inherits is whether it starts inside quotes.
Each file split is therefore evaluated for both initial states, one summary row per split resolves
the actual state, and only the lines of multi-line records are then grouped together.

Two flags encode the state transition of a line or sequence of lines: `opens` means it ends inside
quotes when it starts outside them, and `carries` means starting inside would invert that result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from storelytics.functions import zero_if_null
from storelytics.sources.schemas import SchemaError
from storelytics.sources.scratch import materialize, materialize_measuring

# Assume an unclosed quote if the splits that one record fully spans exceed this many bytes.
MAX_RECORD_BYTES = 64 << 20

_QUOTED = r'"(?:[^"]++|"")*+'
# A quote opens a value only at the start of a field, so a stray quote corrupts only its own record.
_ENDS_QUOTED = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def csv_records(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw `record` in a file or directory, with its `file` and 1-based `number` in it.

    Records end at an unquoted LF or CRLF, or at the end of the file. Blank lines are numbered but
    not returned. The result doesn't depend on how Spark splits the files. Raises a `SchemaError`
    identifying the record if one is too large to reassemble.
    """
    lines = materialize(_read_lines_with_quote_states(spark, location))
    numbered_lines = lines.join(_splits(lines), ["file", "split"]).select(
        "file",
        struct("split", "position", "text").alias("line"),
        (col("records_before") + _select_by_quote_state("ended_before") + 1).alias(
            "number"
        ),
        (
            _select_by_quote_state("begins_quoted")
            | _select_by_quote_state("ends_quoted")
        ).alias("is_part"),
    )
    single_line_df = numbered_lines.filter("NOT is_part").select(
        "file", "number", col("line.text").alias("record")
    )
    record_text = array_join(sort_array(collect_list("line"))["text"], "\n")
    multi_line_df = (
        numbered_lines.filter("is_part")
        .groupBy("file", "number")
        .agg(record_text.alias("record"))
    )

    record = col("record")
    # Strip the CR by bytes: a character-based substring could also drop an invalid UTF-8 byte.
    without_cr = (
        record.cast("binary").substr(lit(1), octet_length(record) - 1).cast("string")
    )
    records = single_line_df.union(multi_line_df).filter(~record.isin("", "\r"))
    return records.withColumn(
        "record", when(record.endswith("\r"), without_cr).otherwise(record)
    )


def _read_lines_with_quote_states(spark: SparkSession, location: str) -> DataFrame:
    """Read each line with its quote state for a split starting `outside` or `inside` quotes."""
    text = col("value")
    opens = text.rlike(_ENDS_QUOTED)
    lines = spark.read.text(location, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        text.alias("text"),
        opens.alias("opens"),
        (opens != concat(lit('"'), text).rlike(_ENDS_QUOTED)).alias("carries"),
    )
    preceding_window = _earlier(Window.partitionBy("file", "split").orderBy("position"))

    def build_quote_state(split_begins_quoted: bool) -> Column:
        begins_quoted = col("lead_opens") != (col("lead_carries") & split_begins_quoted)
        ends_quoted = col("opens") != (col("carries") & begins_quoted)
        return struct(
            begins_quoted.alias("begins_quoted"),
            ends_quoted.alias("ends_quoted"),
            count_if(~ends_quoted).over(preceding_window).alias("ended_before"),
        )

    states = build_quote_state(False).alias("outside"), build_quote_state(True).alias(
        "inside"
    )
    return _with_prefix_state(lines, preceding_window).select(
        "file", "split", "position", "text", *states
    )


def _splits(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state (`is_inside`) and offset (`records_before`)."""
    summaries = lines.groupBy("file", "split").agg(
        *[max_by(state, "position").alias(state) for state in ("outside", "inside")],
        F.sum(octet_length("text") + 1).alias("bytes"),
    )
    opens = col("outside.ends_quoted")
    transitions = {"opens": opens, "carries": opens != col("inside.ends_quoted")}
    preceding_window = _earlier(Window.partitionBy("file").orderBy("split"))
    record_window = Window.partitionBy("file", "records_before")
    splits = (
        _with_prefix_state(summaries.withColumns(transitions), preceding_window)
        .withColumnRenamed("lead_opens", "is_inside")
        .withColumn(
            "ended",
            _select_by_quote_state("ended_before")
            + (~_select_by_quote_state("ends_quoted")).cast("long"),
        )
        .withColumn(
            "records_before", zero_if_null(F.sum("ended").over(preceding_window))
        )
        .withColumn(
            "filled", F.sum(when(col("ended") == 0, col("bytes"))).over(record_window)
        )
        .select("file", "split", "is_inside", "records_before", "filled")
    )
    record_label = format_string("record %d of %s", col("records_before") + 1, "file")
    splits, metrics = materialize_measuring(
        splits, too_long=F.min(when(col("filled") > MAX_RECORD_BYTES, record_label))
    )
    if metrics["too_long"]:
        raise SchemaError(
            f"{metrics['too_long']} has a quote open for over {MAX_RECORD_BYTES} bytes"
        )
    return splits


def _with_prefix_state(df: DataFrame, preceding_window: WindowSpec) -> DataFrame:
    """Add the cumulative state transition of preceding rows as `lead_opens` and `lead_carries`.

    Each row with `opens` set toggles the state, starting at the last row where `carries` is false.
    """
    open_count = col("opened")
    count_at_reset = F.max(when(~col("carries"), open_count)).over(preceding_window)
    toggle_count = open_count - zero_if_null(count_at_reset)
    prefix_state = {
        "lead_opens": toggle_count % 2 == 1,
        "lead_carries": count_at_reset.isNull(),
    }
    return df.withColumn(
        "opened", count_if("opens").over(preceding_window)
    ).withColumns(prefix_state)


def _earlier(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _select_by_quote_state(field: str) -> Column:
    return when(col("is_inside"), col("inside")[field]).otherwise(col("outside")[field])
