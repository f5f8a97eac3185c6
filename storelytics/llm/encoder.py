"""Token ids from a `tokenizers` file, inside a task."""

from __future__ import annotations

import os
import string
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from storelytics.llm.batches import sizes_to_offsets, strings_from_bytes, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# An encoder forgets the stretches that it has seen once they take about this much memory.
CACHE_BYTES = 192 << 20
_BYTES_PER_ENTRY = 160
# The tokenizer is faster on this many stretches in one text than on each by itself.
_CHUNKS_PER_JOIN = 256
# Where a text may be cut, given two bytes in a row.
_BEFORE_BOTH, _BETWEEN = 1, 2


def read_tokenizer(path: str | None) -> str:
    """The content of a tokenizer file, by default `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give a tokenizer's path, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Gives whole texts the ids that the tokenizer gives them without special tokens added.

    The tokenizer is slow, and most words of a corpus are repeats. Where it is known to split texts
    at certain bytes, it is asked only once for each distinct stretch between them.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._splits = _build_safe_split_table(self._tokenizer)
        # A byte-level token has one character for each byte of text.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[number] = len(token.content.encode())
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts laid end to end, and the offsets of the texts among them."""
        if self._splits is None:
            return self._ask_tokenizer(texts)
        data, text_offsets = utf8_bytes(texts)
        kinds = self._kinds_of_pairs(data, text_offsets)
        is_cut = kinds == _BEFORE_BOTH
        is_cut[1:] |= kinds[:-1] == _BETWEEN
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        stretches = strings_from_bytes(data, cuts).dictionary_encode()
        packed, offsets = utf8_bytes(
            self._recall(stretches.dictionary).take(stretches.indices)
        )
        return packed.view(np.uint32), offsets[np.searchsorted(cuts, text_offsets)] // 4

    def _kinds_of_pairs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each place, how the next two bytes may be cut, if they belong to one text."""
        kinds = np.zeros(len(data) + 1, np.uint8)
        kinds[:-2] = self._splits[data[:-1].astype(np.uint16) << 8 | data[1:]]
        kinds[offsets - 1] = 0
        return kinds

    def _recall(self, stretches: pa.Array) -> pa.Array:
        """The ids of each of some distinct stretches, at four bytes each."""
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        listed = _as_list(stretches)
        packed = list(map(self._known.get, listed))
        if unseen := [place for place, ids in enumerate(packed) if ids is None]:
            for place, ids in zip(unseen, self._learn(stretches.take(unseen))):
                packed[place] = self._known[listed[place]] = ids
        return pa.array(packed, pa.large_binary())

    def _learn(self, stretches: pa.Array) -> list[bytes]:
        data, offsets = utf8_bytes(stretches)
        # A stretch that opens with a sure split may be put after any other.
        opens_text = self._kinds_of_pairs(data, offsets)[offsets] != _BEFORE_BOTH
        opens_text[::_CHUNKS_PER_JOIN] = True
        ids, _ = self._ask_tokenizer(strings_from_bytes(data, offsets[opens_text]))
        ends = 4 * np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        packed = ids.tobytes()
        self._known_bytes += len(data) + len(packed) + _BYTES_PER_ENTRY * len(stretches)
        return [packed[start:end] for start, end in pairwise(ends.tolist())]

    def _ask_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        lists = [
            encode([text], add_special_tokens=False)[0].ids for text in _as_list(texts)
        ]
        return np.fromiter(chain(*lists), np.uint32), sizes_to_offsets(
            list(map(len, lists))
        )


def _as_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray | None:
    """Where a plain byte-level tokenizer is sure to split around each pair of bytes, else None.

    It starts a word at the last white space before anything else, and ends one where letters end.
    """
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    is_plain = (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, ByteLevel.alphabet())
    )
    if not is_plain:
        return None

    kinds = np.zeros((256, 256), np.uint8)
    # Beyond ASCII, these bytes start all characters that are white space.
    visible = [byte for byte in range(0x21, 256) if byte not in b"\xc2\xe1\xe2\xe3"]
    kinds[np.ix_(list(b" \n"), visible)] = _BEFORE_BOTH
    letters = string.ascii_letters.encode()
    marks = string.punctuation.encode()
    kinds[np.ix_(list(letters), list(marks))] = _BETWEEN
    for token in tokenizer.get_added_tokens_decoder().values():
        content = token.content.encode()
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or content.split() != [content]
        ):
            return None
        # An added token stands whole, and the white space before it ends a text of its own.
        kinds[list(content[:-1]), list(content[1:])] = 0
        kinds[list(b" \n"), content[0]] = 0
    return kinds.ravel()
