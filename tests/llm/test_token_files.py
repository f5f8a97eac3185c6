"""Round-trip tests for token files against the tokenizer's output, with and without Spark."""

import io
import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from storelytics.llm import encoder
from storelytics.llm.encoder import Encoder, read_tokenizer
from storelytics.llm.queries import stored_token_checksums
from storelytics.llm.token_files import (
    DICTIONARY,
    MANIFEST,
    ShardReader,
    TokenFiles,
    write_token_files,
)
from tests.llm.texts import documents, generate_prose, records, table

# Synthetic fragments that a tokenizer may split on, including a special token literal.
TEXT_FRAGMENTS = [
    *"aZé字🎵1.'<|> \n\t\r\x00\x1f\x85\xa0 　",
    " ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_file(name: str = encoder.DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_texts(texts, name: str = encoder.DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rng = random.Random(4)
    texts = [generate_prose(rng, rng.randint(8, 40)) for _ in range(600)]
    output_dir = tmp_path_factory.mktemp("tokens") / "a földer"
    rows = rng.sample(list(enumerate(texts)), len(texts))
    files = write_token_files(documents(spark, rows), str(output_dir), end_id=7)
    return files, output_dir, [[*ids, 7] for ids in encode_texts(texts)]


@pytest.mark.parametrize("name", [encoder.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoder, "CACHE_BYTES", 1 << 20)
    rng = random.Random(1)
    chunked_encoder = Encoder(read_tokenizer(tokenizer_file(name)))
    for _ in range(4):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(4000)
        ]
        ids, offsets = chunked_encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
            texts, name
        )


def test_stored_token_checksums_cover_all_documents_in_id_order(
    spark, data_dir, tmp_path
):
    rows = [
        (row["doc_id"], row["text"]) for row in table(data_dir / "sf0.001", "documents")
    ]
    rows += [
        (-5, None),
        (2**62, ""),
        (-(2**63), "word " * 300_000),
        (900, "é" * 20_000),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(
        tuple(row) for row in stored_token_checksums(spark, str(tmp_path)).collect()
    )

    doc_ids, texts = zip(*sorted(rows))
    sequences = [[*ids, 2] for ids in encode_texts(texts)]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in sequences]
    start_offsets = accumulate(map(len, sequences), initial=0)
    assert actual == list(zip(doc_ids, start_offsets, map(len, sequences), checksums))


def test_concatenated_shards_form_valid_zstd_stream_in_id_order(written):
    files, output_dir, sequences = written
    stream = b"".join(
        shard.read_bytes() for shard in sorted(output_dir.glob("shard-*.zst"))
    )
    dictionary = zstandard.ZstdCompressionDict((output_dir / DICTIONARY).read_bytes())
    decompressed = io.BytesIO()
    zstandard.ZstdDecompressor(dictionary).copy_stream(io.BytesIO(stream), decompressed)
    assert np.frombuffer(decompressed.getvalue(), "<u2").tolist() == [
        n for ids in sequences for n in ids
    ]
    assert (files.manifest["documents"], files.manifest["tokens"]) == (
        600,
        sum(map(len, sequences)),
    )

    no_dict_compressor = zstandard.ZstdCompressor(write_checksum=True)
    assert len(stream) < 0.8 * sum(
        len(no_dict_compressor.compress(np.array(ids, "<u2"))) for ids in sequences
    )


def test_reads_individual_documents_by_offset(written):
    files, output_dir, sequences = written
    index_df = files.index.filter("doc_id IN (3, 4, 17, 599)")
    actual = {row["doc_id"]: row["token_ids"] for row in records(files.read(index_df))}
    assert actual == {doc_id: sequences[doc_id] for doc_id in (3, 4, 17, 599)}

    locations = (
        index_df.orderBy(index_df.doc_id.desc())
        .select("shard", "offset", "size")
        .collect()
    )
    without_spark = ShardReader.open(output_dir.as_uri()).read(locations)
    assert [ids.tolist() for ids in without_spark] == [
        sequences[n] for n in (599, 17, 4, 3)
    ]


def test_round_trips_duplicate_and_null_doc_ids_with_32_bit_tokens(spark, tmp_path):
    rows = [(None, "last"), (2**63 - 1, "late"), (1, "twice"), (1, "twice"), (0, None)]
    files = write_token_files(documents(spark, rows), str(tmp_path), end_id=70_000)
    actual = [
        (row["doc_id"], row["token_ids"])
        for row in records(files.read().orderBy("start"))
    ]
    assert actual == [
        (doc_id, [*encode_texts([text])[0], 70_000]) for doc_id, text in reversed(rows)
    ]


def test_detects_corrupt_and_mismatched_files(spark, written, tmp_path):
    files = write_token_files(
        documents(spark, [(1, "one two three")]), str(tmp_path), end_id=2
    )
    locations = files.index.select("shard", "offset", "size").collect()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), end_id=2)

    # Deliberately corrupt the files, one at a time.
    (shard,) = tmp_path.glob("shard-*.zst")
    shard.write_bytes(shard.read_bytes()[:-1] + b"?")
    with pytest.raises(zstandard.ZstdError, match="checksum"):
        list(files.shards.read(locations))
    shard.write_bytes(next(written[1].glob("shard-*.zst")).read_bytes())
    with pytest.raises(ValueError, match="another dictionary"):
        list(files.shards.read(locations))
    (tmp_path / DICTIONARY).write_bytes(b"other")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenFiles(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=MANIFEST):
        TokenFiles(spark, str(tmp_path / "index"))


def test_empty_input_writes_no_shards(spark, tmp_path):
    files = write_token_files(documents(spark, []), str(tmp_path), end_id=2)
    assert files.read().collect() == [] and not list(tmp_path.glob("shard-*"))
