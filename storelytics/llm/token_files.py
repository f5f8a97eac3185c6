"""Store token ids in compressed binary files with random access to individual documents.

A token file directory contains:

- `dictionary.zdict`: a zstandard dictionary trained on serialized id arrays, so that even short
  documents compress well.
- `shard-<number>.zst`: a skippable frame with the dictionary's SHA-256, followed by one checksummed
  frame of little-endian ids per document. Shards and frames are sorted by `doc_id`, so
  `zstd -d -D dictionary.zdict` decompresses the shards into one flat array of ids.
- `index`: a Parquet table with each document's `doc_id`, its `n_tokens`, its `start` in that flat
  array, and the `shard`, `offset` and `size` of its frame.
- `manifest.json`: the id dtype, the totals, and the SHA-256 of the dictionary and of the
  tokenizer. It is written last, so a directory without it is incomplete.

Tasks open the shards with PyArrow, so the directory must be on a shared mount, HDFS or an object
store that PyArrow can access.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    count,
    floor,
    isnull,
    left,
    lit,
    spark_partition_id,
)

from storelytics.llm.batches import (
    sizes_to_offsets,
    cache_per_worker,
    runs,
    iter_text_slices,
)
from storelytics.llm.corpus import document_key
from storelytics.llm.encoder import Encoder, read_tokenizer
from storelytics.session import shuffle_partitions
from storelytics.sources.files import SharedPath
from storelytics.sources.scratch import materialize_measuring, scratch_scope

MANIFEST = "manifest.json"
DICTIONARY = "dictionary.zdict"
INDEX = "index"
_INDEX_COLUMNS = ["doc_id", "start", "n_tokens", "shard", "offset", "size"]
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
# Approximate number of token ids per output batch.
_SLICE_IDS = 1 << 19
# Frames in the same shard chunk of this size are read by the same task.
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """The zstandard `level`, the dictionary size, and limits on the dictionary's training sample.

    The sample is drawn from the whole corpus. It affects the compression ratio, never the ids.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_documents: int = 1024
    sample_chars: int = 4096


@dataclass(frozen=True)
class ShardReader:
    """A self-contained frame reader, usable in a Spark task or in a data loader without Spark."""

    uri: str
    id_type: str
    dictionary: bytes

    @staticmethod
    def open(uri: str) -> ShardReader:
        """Open a fully written directory. Raises ValueError on a dictionary checksum mismatch."""
        manifest = json.loads(_read_file(uri, MANIFEST))
        reader = ShardReader(uri, manifest["id_type"], _read_file(uri, DICTIONARY))
        if reader.dictionary_hash.hex() != manifest["dictionary_sha256"]:
            raise ValueError(f"{uri} was written with another dictionary")
        return reader

    @property
    def dictionary_hash(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    @property
    def header(self) -> bytes:
        return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, 32) + self.dictionary_hash

    def read(self, locations: Iterable[tuple[int, int, int]]) -> Iterator[np.ndarray]:
        """Yield the ids at each indexed `(shard, offset, size)`, fetching only those frames."""
        fs, directory = _file_system(self.uri)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for shard, shard_locations in groupby(locations, itemgetter(0)):
            _, offsets, sizes = np.array(list(shard_locations)).T
            with fs.open_input_file(_shard_path(directory, shard)) as file:
                if file.read(len(self.header)) != self.header:
                    raise ValueError(
                        f"shard {shard} was written with another dictionary"
                    )
                # Coalesce contiguous frames into a single read request.
                gaps = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
                for start, frame_sizes in zip(
                    offsets[np.append(0, gaps)], np.split(sizes, gaps)
                ):
                    buffer = pa.BufferReader(file.read_at(frame_sizes.sum(), start))
                    for size in frame_sizes.tolist():
                        yield np.frombuffer(
                            decompressor.decompress(buffer.read(size)), self.id_type
                        )


class TokenFiles:
    """A fully written token file directory, with its `index` and `manifest`."""

    def __init__(self, spark: SparkSession, location: str):
        directory = SharedPath(spark, location)
        self.shards = ShardReader.open(directory.uri)
        self.manifest = json.loads((directory / MANIFEST).read_text())
        self.index = spark.read.parquet((directory / INDEX).location)

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read `doc_id`, `start` and `token_ids` for all documents, or for the given index rows."""
        index_df = self.index if index_df is None else index_df
        chunk_id = floor(F.col("offset") / _CHUNK_BYTES)
        return (
            index_df.repartition(
                shuffle_partitions(index_df.sparkSession), "shard", chunk_id
            )
            .sortWithinPartitions("shard", "offset")
            .select("doc_id", "start", _read_token_ids(self.shards).alias("token_ids"))
        )


def write_token_files(
    documents: DataFrame,
    location: str,
    end_id: int,
    tokenizer_path: str | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenFiles:
    """Tokenize each full text, append `end_id`, and write the ids to a new or empty directory.

    A null or empty text produces only `end_id`. Every row is written, including duplicates. Rows
    with a null `doc_id` sort last, and ties are broken by a hash of the text. Other columns are
    ignored, and an empty input produces an empty index and no shards.

    The texts are shuffled once, into one shard per shuffle partition. Each task streams its shard
    to a temporary file and then renames it, so task retries are idempotent.
    """
    spark = documents.sparkSession
    directory = SharedPath(spark, location)
    if directory.exists() and not directory.is_empty():
        raise FileExistsError(f"{location} is not empty")
    if not 0 <= end_id < 2**31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    tokenizer = read_tokenizer(tokenizer_path)
    encoder = Encoder(tokenizer)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    texts_df = documents.select(F.col("doc_id").cast("long"), "text").fillna(
        {"text": ""}
    )

    samples = _serialize_tokens(
        encoder, _sample_texts(texts_df, compression), end_id, id_type
    )
    shards = ShardReader(
        directory.uri, id_type, _train_dictionary(samples, compression)
    )
    fs, path = _file_system(shards.uri)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{DICTIONARY}") as file:
        file.write(shards.dictionary)

    sort_keys = isnull("doc_id"), document_key(texts_df)
    write_partition = partial(
        _write_shard,
        shards,
        cache_per_worker(Encoder, tokenizer),
        end_id,
        compression.level,
    )
    with scratch_scope():
        index_df, totals = materialize_measuring(
            texts_df.repartitionByRange(shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", spark_partition_id().cast("long"))
            .mapInArrow(
                write_partition, ", ".join(f"{name} long" for name in _INDEX_COLUMNS)
            ),
            documents=count("*"),
            tokens=coalesce(F.sum("n_tokens"), lit(0)),
        )
        _with_global_offsets(index_df).write.parquet((directory / INDEX).location)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": shards.dictionary_hash.hex(),
        "tokenizer_sha256": hashlib.sha256(tokenizer.encode()).hexdigest(),
    }
    (directory / MANIFEST).publish_text(json.dumps(manifest | totals, indent=2))
    return TokenFiles(spark, location)


def _sample_texts(df: DataFrame, compression: CompressionConfig) -> pa.Array:
    fraction = min(1.0, compression.sample_documents / max(df.count(), 1))
    prefixes = df.sample(fraction, seed=0).select(
        left("text", lit(compression.sample_chars))
    )
    return prefixes.limit(compression.sample_documents).toArrow()[0].combine_chunks()


def _train_dictionary(
    samples: list[np.ndarray], compression: CompressionConfig
) -> bytes:
    serialized = [ids.tobytes() for ids in samples]
    try:
        size = compression.dictionary_bytes
        level = compression.level
        return zstandard.train_dictionary(
            size, serialized, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so fall back to using the raw samples as the dictionary.
        return b"".join(serialized)[: compression.dictionary_bytes]


def _serialize_tokens(
    encoder: Encoder, texts: pa.Array, end_id: int, id_type: str
) -> list[np.ndarray]:
    """Return each text's token ids with `end_id` appended."""
    if not len(texts):
        return []
    ids, offsets = encoder.encode(texts)
    terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
    return np.split(terminated_ids, (offsets + np.arange(len(offsets)))[1:-1])


def _write_shard(
    shards: ShardReader,
    encoder: Callable[[], Encoder],
    end_id: int,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames and yield their index entries, with shard-relative `start`."""
    fs, directory = _file_system(shards.uri)
    dictionary = zstandard.ZstdCompressionDict(shards.dictionary)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for shard, slices in groupby(
        iter_text_slices(batches), lambda item: item[0]["shard"][0].as_py()
    ):
        temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
        start = 0
        with fs.open_output_stream(temp_path) as file:
            file.write(shards.header)
            for batch, texts in slices:
                arrays = _serialize_tokens(encoder(), texts, end_id, shards.id_type)
                frames = [compressor.compress(ids) for ids in arrays]
                starts = start + sizes_to_offsets(list(map(len, arrays)))
                offsets = file.tell() + sizes_to_offsets(list(map(len, frames)))
                file.write(b"".join(frames))
                start = starts[-1]
                document_cols = batch["doc_id"], starts[:-1], np.diff(starts)
                location_cols = batch["shard"], offsets[:-1], np.diff(offsets)
                yield pa.record_batch(
                    [*document_cols, *location_cols], names=_INDEX_COLUMNS
                )
        fs.move(temp_path, _shard_path(directory, shard))


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    totals = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    # Small enough to broadcast: one row per shuffle partition.
    offsets = broadcast(totals.select("shard", preceding_tokens.alias("before")))
    joined = index_df.join(offsets, "shard").withColumn(
        "start", F.col("before") + F.col("start")
    )
    return joined.select(_INDEX_COLUMNS)


def _read_token_ids(shards: ShardReader) -> Column:
    @arrow_udf("array<int>")
    def fetch(index_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in index_batches:
            token_counts, *location_cols = (col.to_numpy() for col in batch.flatten())
            for rows in runs(token_counts, _SLICE_IDS):
                arrays = list(
                    shards.read(zip(*(col[rows].tolist() for col in location_cols)))
                )
                offsets = sizes_to_offsets(list(map(len, arrays)))
                if not np.array_equal(np.diff(offsets), token_counts[rows]):
                    raise ValueError(
                        f"the index of {shards.uri} doesn't match its shards"
                    )
                ids = np.concatenate(arrays).astype(np.int32)
                yield pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    return fetch(F.struct("n_tokens", "shard", "offset", "size"))


def _file_system(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while PyArrow expects s3.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _read_file(uri: str, name: str) -> bytes:
    fs, directory = _file_system(uri)
    with fs.open_input_file(f"{directory}/{name}") as file:
        return file.read()


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:06d}.zst"
