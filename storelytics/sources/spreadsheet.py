"""Lossless exports to plain directories of CSV or Parquet files that any tool can open."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storelytics.sources.files import SharedPath

FORMATS = ("csv", "parquet")

# RFC 4180 quoting. A null is an empty field and an empty string is "". With default options, the
# parser would rewrite carriage returns inside values and treat NUL characters as escapes.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# A worksheet is limited to 1,048,576 rows, so larger results are split across files.
ROWS_PER_FILE = 1_000_000
SCHEMA_FILE = "_schema.json"


class ExportFolder:
    """An output directory that directly contains only the files of the latest export.

    Nothing is ever deleted. Previous exports are archived in a sibling `_earlier` directory, and a
    non-empty directory that isn't an export is rejected.
    """

    def __init__(self, spark: SparkSession, location: str, file_format: str = "csv"):
        if file_format not in FORMATS:
            raise ValueError(f"the format must be one of {FORMATS}")
        self._spark, self._format = spark, file_format
        self._folder = SharedPath(spark, location)

    def replace(self, rows: DataFrame) -> ExportFolder:
        """Export `rows`, replacing the previous export only after the write completes."""
        output_dir = self._folder
        if output_dir.exists() and not (
            output_dir.is_empty() or (output_dir / SCHEMA_FILE).exists()
        ):
            raise FileExistsError(
                f"{output_dir.location} holds something other than an export"
            )
        name = f"{output_dir.name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = output_dir.parent / f"_drafts/{name}"
        writer = rows.write.format(self._format)
        if self._format == "csv":
            writer = writer.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
        writer.save(staging_dir.location)
        (staging_dir / SCHEMA_FILE).publish_text(rows.schema.json())
        if output_dir.exists():
            output_dir.move_to(output_dir.parent / f"_earlier/{name}")
        staging_dir.move_to(output_dir)
        return self

    def read(self) -> DataFrame:
        """Read the exported rows with their original schema."""
        schema = StructType.fromJson(
            json.loads((self._folder / SCHEMA_FILE).read_text())
        )
        reader = self._spark.read.schema(schema).format(self._format)
        if self._format == "csv":
            # By default Spark reads "" as null too. A null sentinel that matches no value prevents
            # that, while unquoted empty fields are still read as null.
            strict_options = {
                "multiLine": True,
                "mode": "FAILFAST",
                "nullValue": uuid.uuid4().hex,
            }
            reader = reader.options(**CSV_DIALECT, **strict_options)
        return reader.load(self._folder.location)
