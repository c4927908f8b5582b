"""Jobs that run each operator with its default settings on the full tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from chokepoint.llm.corpus import in_fold, read_corpus_table
from chokepoint.llm.frames import materialize_and_free_shuffles
from chokepoint.llm.language import fit_language_model, identify_languages
from chokepoint.llm.line_dedup import dedup_lines
from chokepoint.llm.mixing import cycling_weights, plan_mix
from chokepoint.llm.near_dedup import find_near_duplicates
from chokepoint.llm.pieces import encode_pieces
from chokepoint.llm.quality_classifier import (
    extract_features,
    fit_quality_model,
    score_quality,
)
from chokepoint.llm.quality_rules import (
    apply_rules,
    learn_rules,
    compute_document_metrics,
)
from chokepoint.llm.substring_dedup import dedup_substrings
from chokepoint.llm.text import WORD
from chokepoint.llm.top_k import quantize, top_inner_products


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and report which lines each document lost."""
    return dedup_lines(_read_texts(spark, input_dir))


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with boosted trees, excluding the 20% `held_out` fold from training."""
    features = materialize_and_free_shuffles(
        extract_features(_read_texts(spark, input_dir)).drop("text")
    ).withColumn("held_out", in_fold(0, 5))
    model = fit_quality_model(
        features.filter(~col("held_out")).join(_read_labels(spark, input_dir), "doc_id")
    )
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(features, model).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampled word count (`taken`) and `shards`, with source weights cycling through 1, 2, 3."""
    doc_sizes, assignments = plan_mix(
        read_corpus_table(spark, input_dir, "documents"), cycling_weights
    )
    doc_shards = doc_sizes.join(
        assignments.groupBy("key").agg(
            sort_array(collect_list("shard")).alias("shards")
        ),
        "key",
        "left",
    )
    shards = coalesce("shards", array())
    n_sampled = col("size") * size(shards)
    return doc_shards.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        shards.alias("shards"),
    )


def deduplicated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, and return each document's removed word count and a hash of the remaining words."""
    remaining_words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    digest = sha2(array_join(remaining_words, " "), 256).alias("kept_sha256")
    return dedup_substrings(_read_texts(spark, input_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, and flag the document to keep in each group."""
    return find_near_duplicates(_read_texts(spark, input_dir))


def nearest_embeddings(
    spark: SparkSession, input_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each one whose ID is a multiple of `query_every`."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % query_every == 0), vectors)


def piece_encodings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs, and whether they round-trip to the original text."""
    return encode_pieces(_read_texts(spark, input_dir)).drop("text")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's metrics and quality filter result, using rules learned without the 20% `held_out` fold."""
    metrics = materialize_and_free_shuffles(
        compute_document_metrics(_read_texts(spark, input_dir)).drop("text")
    ).withColumn("held_out", in_fold(0, 5))
    rules = learn_rules(
        metrics.filter(~col("held_out")).join(_read_labels(spark, input_dir), "doc_id")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_rules(metrics, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule", "held_out"
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` fold from training."""
    docs = read_corpus_table(spark, input_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")


def _read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "labels").select("doc_id", "quality")
