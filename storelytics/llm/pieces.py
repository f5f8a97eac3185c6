"""Shuffle-free SentencePiece encoding and decoding.

The `sentencepiece` package loads the model and applies its normalisation rules. Segmentation uses
the streaming Viterbi search and produces the same token ids as that package.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from storelytics.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    cache_per_worker,
    concat_ranges,
    runs,
    strings_from_bytes,
    iter_text_slices,
    utf8_bytes,
)
from storelytics.llm.viterbi import StreamingViterbi

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Limits of the per-worker segment cache: number of entries, and characters per segment.
_CACHED_STRETCHES, _CACHED_CHARS = 1 << 18, 64


def encode_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `token_ids` and a `round_trip` flag indicating whether they decode to the original text.

    `model_path` points to a unigram or BPE model on the machine that submits the job, and defaults
    to `DEFAULT_MODEL` in `TOKENIZER_DIR`. Null or empty text produces no ids. The round trip fails
    if normalisation changes the text, the model lacks one of its characters, or it contains the
    whitespace marker U+2581.
    """
    get_codec = cache_per_worker(_Codec, _read_model(model_path))

    @arrow_udf("token_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = get_codec()
        for _, texts in iter_text_slices(
            pa.record_batch({"text": batch}) for batch in batches
        ):
            ids = codec.encode(texts)
            round_trip = pa.array(
                a == b for a, b in zip(codec.decode(ids), texts.to_pylist())
            )
            yield pa.StructArray.from_arrays(
                [ids, round_trip], ["token_ids", "round_trip"]
            )

    encoded = encode("text")
    return documents.withColumns(
        {name: encoded[name] for name in ("token_ids", "round_trip")}
    )


def decode_pieces(token_ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of token ids to text.

    Control ids and null arrays decode to an empty string. Null and out-of-vocabulary ids decode to
    the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    get_codec = cache_per_worker(_Codec, _read_model(model_path))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = get_codec()
        for ids in batches:
            for rows in runs(ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES):
                yield pa.array(codec.decode(ids[rows]), pa.string())

    return decode(token_ids.cast("array<int>"))


def _read_model(path: str | None) -> bytes:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give a model's path, or set TOKENIZER_DIR")
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    _Codec(model)
    return model


class _Codec:
    """Encoder and decoder for a model, with lookup tables built once per worker process."""

    def __init__(self, model: bytes):
        # Generated protobuf classes can't be serialised with a task, so import them locally.
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        trainer = proto.trainer_spec
        piece_types = ModelProto.SentencePiece
        if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        present_types = {piece.type for piece in proto.pieces}
        if trainer.treat_whitespace_as_suffix or piece_types.UNUSED in present_types:
            raise ValueError("unused pieces and space suffixes aren't supported")
        if (
            piece_types.USER_DEFINED in present_types
            and trainer.model_type != trainer.BPE
        ):
            raise ValueError(
                "user-defined pieces are supported only in byte-pair models"
            )

        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        self.adds_space = proto.normalizer_spec.add_dummy_prefix
        self.ids = {}
        self.byte_ids = {}
        scores = {}
        surfaces = []
        symbols = []
        for piece_id, piece in enumerate(proto.pieces):
            text, surface = piece.piece.replace(SPACE_MARK, " "), b""
            if piece.type == piece_types.NORMAL:
                self.ids[text], scores[text], surface = (
                    piece_id,
                    piece.score,
                    text.encode(),
                )
            elif piece.type == piece_types.USER_DEFINED:
                self.ids[text], surface = piece_id, text.encode()
                symbols.append(text)
            elif piece.type == piece_types.BYTE:
                surface = bytes.fromhex(piece.piece[3:5])
                self.byte_ids[surface[0]] = piece_id
            elif piece.type == piece_types.UNKNOWN:
                self.unknown_id = piece_id
                surface = trainer.unk_surface.encode()
            surfaces.append(surface)
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.viterbi = StreamingViterbi(
            scores, byte_pair=trainer.model_type == trainer.BPE
        )
        symbol_pattern = "|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self.symbols = re.compile(symbol_pattern) if symbols else None
        self._recall_stretch = lru_cache(_CACHED_STRETCHES)(self._encode_stretch)

        # All Viterbi paths converge between two bytes that no piece or character spans.
        self.converges = np.ones((256, 256), bool)
        self.converges[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for text in self.ids for pair in zip(text.encode(), text.encode()[1:])
        }
        for pair in byte_pairs:
            self.converges[pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at guaranteed token boundaries and encode each distinct segment once."""
        normalized = [
            self.normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        data, text_offsets = utf8_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.converges[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = strings_from_bytes(data, boundaries).dictionary_encode()

        encoded = [
            (
                self._recall_stretch(text)
                if len(text) <= _CACHED_CHARS
                else self._encode_stretch(text)
            )
            for text in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        flat_ids = np.frombuffer(b"".join(encoded), np.int32)
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // flat_ids.itemsize
        )
        indices = segments.indices.to_numpy()
        ids = flat_ids[concat_ranges(sizes_to_offsets(sizes)[indices], sizes[indices])]
        offsets = sizes_to_offsets(sizes[indices])[
            np.searchsorted(boundaries, text_offsets)
        ]
        if not self.byte_ids:
            ids, offsets = self._without_repeated_unknowns(ids, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, starts = utf8_bytes(self.surfaces.take(ids))
        offsets = starts[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        # Only a regular piece can contain the dummy prefix space added during encoding.
        first_ids = np.append(ids, self.unknown_id)[
            np.searchsorted(starts, offsets, "right") - 1
        ]
        has_prefix = np.isin(first_ids, list(self.ids.values())) & self.adds_space
        spans = zip(offsets, offsets[1:], np.where(has_prefix, " ", ""))
        return [
            _decode_utf8(data[start:end]).removeprefix(prefix)
            for start, end, prefix in spans
        ]

    def _encode_stretch(self, segment: str) -> bytes:
        ids = array("i")
        tokenize = self._around_symbols if self.symbols else self.viterbi.pieces
        for piece in tokenize(segment):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(
                    self.byte_ids.get(byte, self.unknown_id) for byte in piece.encode()
                )
        return ids.tobytes()

    def _around_symbols(self, segment: str) -> Iterator[str]:
        """Tokenize a segment without splitting or merging user-defined symbols."""
        start = 0
        for match in self.symbols.finditer(segment):
            yield from self.viterbi.pieces(segment[start : match.start()])
            yield match[0]
            start = match.end()
        yield from self.viterbi.pieces(segment[start:])

    def _without_repeated_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (ids[:-1] != self.unknown_id)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets]


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))
