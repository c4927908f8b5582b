"""Test non-default model types against the sentencepiece library."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from chokepoint.llm.pieces import PieceCodec, encode_pieces
from tests.llm.samples import create_corpus_df
from tests.support import assert_rows

UNIGRAM, BPE, WORDS = 1, 2, 3
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6

SYMBOLS = ("<sep>", "<sep>>", "p>a", "cbcbc", "#", "[▁]")
FRAGMENTS = [*"aabbccü  xy小#>", "<sep>", "<se", "cbcbc", "[ ]", "<s>"]


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_piece(text, score=0.0, kind=NORMAL):
    return field(
        1,
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind]),
    )


def build_serialized_model(kind, byte_pieces=False, symbols=(), unit=1 / 128):
    """Build a serialised model with a synthetic vocabulary and random scores that are multiples of `unit`."""
    rng = random.Random(1)
    vocab = {"".join(rng.choices("abcü", k=rng.randint(2, 4))) for _ in range(80)} | {
        *"abcü▁",
        "▁a",
        "▁ab",
        "▁c",
    }
    scores = rng.sample(range(64, 2000), len(vocab))
    pieces = [
        serialize_piece("<unk>", kind=UNKNOWN),
        serialize_piece("<s>", kind=CONTROL),
        serialize_piece("</s>", kind=CONTROL),
    ]
    pieces += [serialize_piece(symbol, kind=USER_DEFINED) for symbol in symbols]
    pieces += [
        serialize_piece(f"<0x{byte:02X}>", kind=BYTE)
        for byte in range(256)
        if byte_pieces
    ]
    pieces += [
        serialize_piece(text, -score * unit)
        for text, score in zip(sorted(vocab), scores)
    ]
    return (
        b"".join(pieces)
        + field(2, bytes([0x18, kind, 0x98, 0x02, byte_pieces]))
        + field(3, b"")
    )


def assert_matches_sentencepiece(model):
    rng = random.Random(2)
    library = SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    for batch_size in (1000, *[1] * 50):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))
            for _ in range(batch_size)
        ]
        ids, expected = codec.encode(pa.array(texts)), library.encode(texts)
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == [
            library.decode(piece_ids) for piece_ids in expected
        ]


@pytest.mark.parametrize("symbols", [(), SYMBOLS])
@pytest.mark.parametrize("byte_pieces", [False, True])
@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_encode_and_decode_match_sentencepiece(kind, byte_pieces, symbols):
    assert_matches_sentencepiece(build_serialized_model(kind, byte_pieces, symbols))


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_integer_scores_do_not_determine_model_type(kind):
    assert_matches_sentencepiece(build_serialized_model(kind, unit=1))


def test_model_loaded_from_path_is_available_on_executors(spark, tmp_path):
    path, rows = tmp_path / "own.model", [(1, "ab<sep>cü"), (2, "x # a")]
    path.write_bytes(build_serialized_model(UNIGRAM, symbols=SYMBOLS))
    library = SentencePieceProcessor(model_file=str(path))
    encoded = encode_pieces(create_corpus_df(spark, rows), str(path)).select(
        "doc_id", "piece_ids", "round_trip"
    )
    assert_rows(
        encoded,
        [(doc_id, library.encode(text), "x" not in text) for doc_id, text in rows],
    )


def test_rejects_word_model_before_any_task_runs(spark, tmp_path):
    path = tmp_path / "words.model"
    path.write_bytes(build_serialized_model(WORDS))
    with pytest.raises(ValueError, match="unigram and BPE"):
        encode_pieces(create_corpus_df(spark, []), str(path))
