"""End-to-end pipeline tests on a corpus seeded with one test case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from chokepoint.llm.pieces import decode_pieces
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_prose,
    columns_preserved,
    generate_words,
)
from tests.support import assert_rows, collect_tuples

CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "removed_lines",
    "kept",
    "shard",
    "key",
    "column_0",
)
BOILERPLATE_LINE = "Kalo mitu nesa 2021 ripo vedu"
CLEAN_DOC_COUNT = 60
NO_LETTERS, COPY, NEAR_COPY, WITH_NOTICE, LONG = range(100, 105)


def make_corpus_rows():
    rows = [
        (n, generate_prose(n, 70, language), language, f"source{n % 2}")
        for n, language in enumerate(["aa", "bb", "cc"] * 20)
    ]
    line_words = generate_words("line", 200)
    rows[0], rows[3] = (0, " ".join(line_words), "aa", "source0"), (
        3,
        f"{rows[3][1]}\n{BOILERPLATE_LINE}",
        "aa",
        "source1",
    )
    rows += [
        (NO_LETTERS, "12 34 $$", "aa", "source0"),
        (COPY, rows[1][1], "bb", "source0"),
        (
            NEAR_COPY,
            " ".join([*line_words[:100], "changed", *line_words[101:]]),
            "aa",
            "source0",
        ),
        (
            WITH_NOTICE,
            f"{generate_prose('own', 30)}\n{BOILERPLATE_LINE.replace('21', '22')}",
            None,
            None,
        ),
        (LONG, generate_prose("long", 20_000), "aa", "source1"),
        (None, generate_prose("no id", 30), "aa", "source0"),
        rows[2],
    ]
    return [
        (*row, None)
        for row in rows
        + [(200 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    create_corpus_df(
        spark, make_corpus_rows(), *CONFLICTING_COLUMNS, columns=DOCUMENT_SCHEMA
    ).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return folder


@pytest.fixture(scope="module")
def after(spark, folder):
    return {
        name: spark.read.parquet(f"{folder}/out/{name}/attempt-0001")
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_filter_drops_its_target_and_keeps_clean_documents(after):
    expected = Counter(
        [
            *range(CLEAN_DOC_COUNT),
            2,
            None,
            NO_LETTERS,
            COPY,
            NEAR_COPY,
            WITH_NOTICE,
            LONG,
        ]
    )
    for stage, dropped_id in {
        "language_id": NO_LETTERS,
        "line_dedup": COPY,
        "near_dedup": NEAR_COPY,
    }.items():
        del expected[dropped_id]
        assert (
            Counter(
                doc_id
                for doc_id, *_ in collect_tuples(after[stage])
                if (doc_id or 0) < 200
            )
            == expected
        )
    assert after["language_id"].filter("text IS NULL OR text = ''").isEmpty()
    expected_text = generate_prose("own", 30)
    assert_rows(
        after["line_dedup"].filter(f"doc_id = {WITH_NOTICE}").select("text", "n_chars"),
        [(expected_text, len(expected_text))],
    )


def test_all_stages_except_last_preserve_input_schema(spark, folder, after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            after[name].dtypes
            == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        )
        assert columns_preserved(after[name], *CONFLICTING_COLUMNS)


def test_source_mix_upsamples_small_sources_and_encoding_round_trips(after):
    mixed_rows = collect_tuples(after["source_mix"].select("doc_id", "text"))
    assert set(mixed_rows) <= set(
        collect_tuples(after["near_dedup"].select("doc_id", "text"))
    )
    assert Counter(doc_id for doc_id, _ in mixed_rows)[WITH_NOTICE] == 3
    assert_rows(
        decode_pieces(after["sentencepiece"]).select("doc_id", "text"), mixed_rows
    )


def test_interrupted_run_resumes_from_incomplete_stage(spark, folder, after):
    (folder / "out" / "sentencepiece" / "attempt-0002").mkdir()
    assert (
        corpus_pipeline.run(spark, str(folder), f"{folder}/out").count()
        == after["source_mix"].count()
    )
    assert [
        len(list((folder / "out" / name).iterdir()))
        for name, _ in corpus_pipeline.STAGES
    ] == [1, 1, 1, 1, 3]


def test_all_stages_handle_null_and_blank_rows(spark):
    docs_df = create_corpus_df(
        spark,
        [(None,) * 5, (1, None, None, None, None), (2, "", "aa", "source0", 0)],
        columns=DOCUMENT_SCHEMA,
    )
    assert [
        stage(spark, docs_df, "").count() for _, stage in corpus_pipeline.STAGES
    ] == [0, 3, 3, 0, 3]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_corpus_df(spark, [], columns=DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
