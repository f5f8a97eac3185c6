"""Test streaming Viterbi tokenization for parity with `sentencepiece` and exact round trips."""

import itertools
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from storelytics.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from storelytics.llm.queries import document_tokens
from storelytics.llm.viterbi import StreamingViterbi
from storelytics.operators.frames import create_small_df
from tests.llm.texts import documents, clashing_columns_preserved, records, table


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def test_sample_token_ids_match_sentencepiece(spark, sample, processor):
    texts = {row["doc_id"]: row["text"] for row in table(sample, "documents")}
    actual = records(document_tokens(spark, sample))
    assert {row["doc_id"]: row["token_ids"] for row in actual} == {
        doc_id: processor.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )


def test_edge_cases_match_sentencepiece_and_round_trip(spark, processor):
    rng = random.Random(8)
    parts = [
        " ",
        "   ",
        "\n",
        "\r",
        "\t",
        "\0",
        "a",
        "aa",
        "the",
        "ing",
        "=",
        "-",
        "<s>",
        "12",
    ]
    parts += ["é", "é", "天气", "🎵", "\U0010fffd", "Привет", ");"]
    texts = [None, "", " " * 1000, "=" * 777, "ab" * 30_000, "a▁b"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(1000)]
    encoded_df = encode_pieces(documents(spark, [(None, text) for text in texts]))
    actual = records(
        encoded_df.withColumn("decoded", decode_pieces(encoded_df["token_ids"]))
    )
    assert len(actual) == len(texts) and clashing_columns_preserved(actual)
    for row in actual:
        text = row["text"] or ""
        assert row["token_ids"] == processor.encode(text)
        assert row["decoded"] == text.replace("▁", " ") and row["round_trip"] == (
            "▁" not in text
        )


def test_decodes_valid_null_and_out_of_range_ids(spark, processor):
    valid_ids = [[], [1, 272, 2], [0, 272], [3 + 0xE2, 3 + 0x82, 272]]
    rows = [(ids,) for ids in [*valid_ids, None, [272, None, -1, 10**6]]]
    ids_df = create_small_df(spark, rows, "ids array<int>")
    actual = [
        row["text"]
        for row in records(ids_df.select(decode_pieces(ids_df["ids"]).alias("text")))
    ]
    assert actual == [
        *map(processor.decode, valid_ids),
        "",
        processor.decode([272, 0, 0, 0]),
    ]


def test_user_defined_symbols_are_not_split(spark, processor, tmp_path):
    rng = random.Random(17)
    model = ModelProto.FromString(processor.serialized_model_proto())
    # Synthetic symbols that overlap each other and ordinary pieces.
    for symbol in ["<turn>", "<turn>>", "><", "\n\n", "e▁t", "🎵🎵"]:
        if processor.piece_to_id(symbol) == processor.unk_id():
            model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
        else:
            model.pieces[processor.piece_to_id(symbol)].type = (
                ModelProto.SentencePiece.USER_DEFINED
            )
    path = tmp_path / "symbols.model"
    path.write_bytes(model.SerializeToString())

    parts = ["<turn>", "<", ">", "turn", "\n", "the", " ", "🎵"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(500)]
    actual = records(encode_pieces(documents(spark, enumerate(texts)), str(path)))
    reference = SentencePieceProcessor(model_file=str(path))
    assert [row["token_ids"] for row in actual] == [
        reference.encode(row["text"]) for row in actual
    ]
    assert len(actual) == len(texts) and all(row["round_trip"] for row in actual)


def test_unigram_model_selects_highest_scoring_path(spark, tmp_path):
    # Synthetic vocabulary whose scores are exactly representable as floats and often tie.
    rng, model = random.Random(9), ModelProto()
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = {
        "".join(rng.choices("▁abc", k=rng.randint(2, 5))) for _ in range(80)
    }
    for piece in sorted(multi_char_pieces | set("▁abc")):
        model.pieces.add(piece=piece, score=-rng.randint(2, 12) / 2)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())

    texts = [
        "".join(rng.choices("aaabbbccc  xé", k=rng.randint(1, 60))) for _ in range(500)
    ]
    actual = records(encode_pieces(documents(spark, enumerate(texts)), str(path)))
    reference = SentencePieceProcessor(model_file=str(path))
    assert [row["token_ids"] for row in actual] == [
        reference.encode(row["text"]) for row in actual
    ]


@pytest.mark.parametrize("byte_pair", [False, True])
def test_emits_pieces_incrementally_from_unbounded_stream(byte_pair):
    viterbi = StreamingViterbi(
        {"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2, "ca": -9}, byte_pair
    )
    chars_read = itertools.count()
    stream = (char for char, _ in zip(itertools.cycle("abc"), chars_read))
    assert list(itertools.islice(viterbi.pieces(stream), 2000)) == ["ab", "c"] * 1000
    assert next(chars_read) <= 3000 + 4


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(documents(spark, [])).collect() == []


def test_unigram_model_tokenizes_a_million_dashes_in_linear_time():
    scores = {"-": -3.0, "--": -4.0, "----": -5.0}
    model = ModelProto()
    piece_types = ModelProto.SentencePiece
    model.normalizer_spec.add_dummy_prefix = False
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    text = "-" * 1_000_003
    actual = list(StreamingViterbi(scores, byte_pair=False).pieces(text))
    assert reference.piece_to_id(actual) == reference.encode(text)
