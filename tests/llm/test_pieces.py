"""Test the Viterbi encoder against the sentencepiece library and with encode/decode round trips."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chokepoint.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from tests.llm.samples import (
    create_corpus_df,
    generate_prose,
    columns_preserved,
    with_edge_case_rows,
)
from tests.support import assert_rows, create_df

FRAGMENTS = [
    *"aeinrst.-=0 \n\r\t",
    "    ",
    "the",
    "ing",
    "tion",
    "ü",
    "小",
    "🌾",
    "ᚠ",
    "\0",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(
    st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def by_scores(model):
    """Return a codec that treats the same vocabulary as a unigram model."""
    return PieceCodec(model, by_merges=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=12))
def test_encode_and_decode_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    expected = [library.encode(text) for text in texts]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_large_batch_encoding_matches_sentencepiece(codec, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(1000)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@pytest.mark.parametrize("count", [10, 300])
def test_unigram_encoding_finds_optimal_segmentation(by_scores, library, count):
    rng = random.Random(count)
    scores = by_scores.search.scores

    def compute_best_score(text):
        prefixes = [
            text[:length]
            for length in range(1, len(text) + 1)
            if text[:length] in scores
        ]
        return max(
            (
                scores[prefix] + compute_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(count)]
    for word, ids in zip(words, by_scores.encode(pa.array(words)).to_pylist()):
        assert library.decode(ids) == word and sum(
            map(library.get_score, ids)
        ) == compute_best_score(f" {word}")


def test_round_trip_handles_edge_cases_and_column_name_collisions(spark, library):
    rows = with_edge_case_rows(
        [
            generate_prose(1, 50, "bb"),
            generate_prose(2, 50, "cc"),
            "ab" * 20_000,
            " " * 1000,
        ]
    )
    encoded = encode_pieces(create_corpus_df(spark, rows, "piece_ids", "_found", "a.b"))
    expected_ids = [None if text is None else library.encode(text) for _, text in rows]
    expected = [
        (row[0], piece_ids, len(piece_ids or ()), True)
        for row, piece_ids in zip(rows, expected_ids)
    ]
    assert_rows(
        encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip"), expected
    )
    assert_rows(decode_pieces(encoded.drop("text")).select("doc_id", "text"), rows)
    assert columns_preserved(encoded, "_found", "a.b")


def test_decodes_control_tokens_invalid_ids_and_incomplete_utf8(spark, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC5>")
    cases = [
        ([1, word_id, 2], "word"),
        ([word_id, -1, None, 10**6], "word ⁇  ⁇  ⁇ "),
        ([lead_byte_id, word_id], "� word"),
    ]
    decoded = decode_pieces(
        create_df(spark, "piece_ids array<int>", [case[:1] for case in cases])
    )
    assert_rows(decoded.select("text"), [case[1:] for case in cases])


def test_empty_input_returns_no_rows(spark):
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).as_uri()
    assert_rows(
        decode_pieces(encode_pieces(create_corpus_df(spark, []), path), path), []
    )
