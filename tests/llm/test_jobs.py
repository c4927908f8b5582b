"""Test the corpus jobs on the sample tables, against reference SQL where possible and by accuracy otherwise."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from chokepoint.llm import jobs, sql
from chokepoint.llm.corpus import read_corpus_table
from tests.support import assert_matches_sql, collect_tuples


@pytest.mark.parametrize(
    "job",
    [
        jobs.deduplicated_lines,
        jobs.deduplicated_substrings,
        jobs.near_duplicate_groups,
        jobs.nearest_embeddings,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), sample_dir, getattr(sql, job.__name__.upper())
    )


def held_out_accuracy(predictions, labels, match_expr):
    return (
        predictions.filter("held_out")
        .join(labels, "doc_id")
        .agg(avg(expr(match_expr).cast("int")))
        .first()[0]
    )


def test_quality_scores_predict_held_out_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    assert (
        held_out_accuracy(
            jobs.quality_scores(spark, sample_dir), labels, "predicted = quality"
        )
        > 0.95
    )


def test_quality_verdicts_match_sql_counts_and_predict_held_out_labels(
    spark, sample_dir
):
    verdicts = jobs.quality_verdicts(spark, sample_dir)
    labels = read_corpus_table(spark, sample_dir, "labels")
    assert_matches_sql(
        verdicts.drop("kept", "failed_rule", "held_out"),
        sample_dir,
        sql.BASE_QUALITY_COUNTS,
    )
    assert (
        held_out_accuracy(
            verdicts.filter("NOT base_failed"), labels, "int(kept) = quality"
        )
        > 0.95
    )


def test_language_predictions_match_held_out_labels(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    assert (
        held_out_accuracy(
            jobs.language_predictions(spark, sample_dir), docs, "lang_pred = lang"
        )
        > 0.98
    )


def test_source_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    mix = jobs.source_mix(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    source_stats = collect_tuples(
        mix.groupBy("source", "source_size", "target").agg(
            F.sum("size"), F.sum("taken"), F.max("size")
        )
    )
    for _, source_size, target, total_size, sampled_size, max_doc_size in source_stats:
        assert (
            total_size == source_size
            and abs(sampled_size - target) <= max_doc_size / 2 + 1
        )
    assert sum(row[2] for row in source_stats) == pytest.approx(
        sum(row[1] for row in source_stats)
    )
    assert mix.filter("taken > 3 * size").isEmpty()


def test_encoding_round_trips_for_every_document(spark, tiny_dir):
    encoded = jobs.piece_encodings(spark, tiny_dir).filter(
        "round_trip AND n_pieces > 0"
    )
    assert encoded.count() == read_corpus_table(spark, tiny_dir, "documents").count()
