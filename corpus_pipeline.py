"""Convert raw documents to shuffled shards of token ids: spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
preserve their input columns. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from chokepoint.llm.corpus import read_corpus_table
from chokepoint.llm.language import UNDETERMINED, fit_language_model, identify_languages
from chokepoint.llm.line_dedup import dedup_lines
from chokepoint.llm.mixing import cycling_weights, mix_sources
from chokepoint.llm.near_dedup import drop_near_duplicates
from chokepoint.llm.pieces import encode_pieces
from chokepoint.llm.text import WORD
from chokepoint.session import build_session, releasing_stages, new_scratch_path
from chokepoint.sources.files import find

MIN_LANGUAGE_SCORE = 0.65

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents without a confident prediction.

    A document is dropped if its text is null, has no letters, or its top language scores below `MIN_LANGUAGE_SCORE`.
    Unlabelled documents are classified like any other. If no document is labelled, the result is empty.
    """
    scored = identify_languages(_alias_extra_columns(docs), fit_language_model(docs))
    return _restore_input_columns(
        docs,
        scored.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left with no words as a result, and recompute `n_chars`.

    The first occurrence of a line is kept. Null and blank texts have no lines removed, so they are retained.
    """
    deduplicated = dedup_lines(_alias_extra_columns(docs))
    filtered = deduplicated.filter(
        (size("removed_lines") == 0) | col("text").rlike(WORD)
    )
    return _restore_input_columns(docs, filtered).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group. Documents with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Resample into shuffled shards, targeting the input word count, with source weights cycling 1, 2, 3, 1, ...

    A document can appear up to three times, always with the same `doc_id`. Documents with no words are not sampled.
    """
    return _restore_input_columns(
        docs,
        mix_sources(_alias_extra_columns(docs), cycling_weights).sortWithinPartitions(
            "shard", "position"
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids (null for null text) and flag whether the encoding round-trips."""
    return encode_pieces(docs).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materialising each stage as Parquet for the next to read.

    Output is written to `<output_dir>/<stage>/attempt-<number>`, by default under the session's shared directory.
    Pass the output directory of an interrupted run to resume it, skipping the completed stages.
    """
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        attempts = find(spark, stage_dir, "attempt-*")
        if not (attempts and find(spark, attempts[-1], "_SUCCESS")):
            attempts.append(f"{stage_dir}/attempt-{len(attempts) + 1:04d}")
            with releasing_stages(spark):
                stage(spark, docs, sf_dir).write.parquet(attempts[-1])
        docs = spark.read.parquet(attempts[-1])
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Give extra columns positional aliases so they cannot collide with an operator's output columns."""
    return docs.toDF(
        *(
            name if name in _DOCUMENT_COLUMNS else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(_alias_extra_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:]).drop("piece_ids").show()
