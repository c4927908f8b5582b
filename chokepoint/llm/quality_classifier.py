"""Quality scoring with gradient-boosted trees over document-level text features."""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from chokepoint.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from chokepoint.llm.frames import add_arrow_columns
from chokepoint.llm.text import code_points, hash_windows, hash_words

# The elements of the `statistics` array. Shares are fractions of characters, words and lines, in that order.
FEATURE_NAMES = (
    "characters",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "words",
    "mean_word_length",
    "distinct_word_share",
    "commonest_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "lines",
    "mean_line_words",
    "repeated_line_share",
    "sentence_line_share",
)

_SENTENCE_ENDS = (".", "?", "!", '"', "。")


def extract_features(docs: DataFrame) -> DataFrame:
    """Add the `statistics` feature vector, in `FEATURE_NAMES` order. A null text is treated as empty and gets zeros."""

    def extract_batch(texts: pa.Array) -> tuple[list[list[float]]]:
        return ([_compute_text_features(text or "") for text in texts.to_pylist()],)

    return add_arrow_columns(docs, extract_batch, ["text"], "statistics array<double>")


def fit_quality_model(
    labelled_df: DataFrame,
    max_rows: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a classifier that predicts `quality` (0 or 1) from `statistics`, ignoring rows with other labels or nulls.

    At most `max_rows` rows are collected. They are sampled and ordered by hash, so the model does not depend on
    partitioning. Rows are not deduplicated. With no training rows, the model scores every text 0.5.
    """
    examples = labelled_df.filter(
        col("quality").isin(0, 1) & col("statistics").isNotNull()
    )
    sampling_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    examples = examples.select(sampling_key.alias("lot"), "statistics", "quality")
    # Pre-filter to rows likely to be sampled before sorting; otherwise every partition would send `max_rows` rows.
    candidates = examples.filter(col("lot") * examples.count() <= 2 * max_rows)
    sample = candidates.orderBy(*examples.columns).limit(max_rows).toArrow()
    return fit_boosted_trees(
        _to_feature_matrix(sample["statistics"]), sample["quality"].to_numpy(), boosting
    )


def score_quality(features_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the probability of good quality, to the output of `extract_features`.

    Every row is scored regardless of its text or id, and identical texts get identical scores.
    """

    def predict_batch(features: pa.Array) -> tuple[np.ndarray]:
        return (model.probability(_to_feature_matrix(features)),)

    return add_arrow_columns(features_df, predict_batch, ["statistics"], "score double")


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURE_NAMES))


def _compute_text_features(text: str) -> list[float]:
    category_counts = Counter()
    for code_point, count in zip(
        *(array.tolist() for array in np.unique(code_points(text), return_counts=True))
    ):
        category = unicodedata.category(chr(code_point))
        category_counts[category[0]] += count
        category_counts[category] += count
    word_hashes = hash_words(text.encode().split())
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    trigram_hashes = np.sort(hash_windows(word_hashes, 3))
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_stats = (
        len(text) - category_counts["Z"] - category_counts["C"],
        len(word_counts),
        word_counts.max(initial=0),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]),
    )
    line_stats = (
        len(word_hashes),
        len(lines) - len(set(lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines),
    )
    return [
        len(text),
        *(
            category_counts[name] / max(len(text), 1)
            for name in ("L", "Lu", "N", "P", "S")
        ),
        len(word_hashes),
        *(count / max(len(word_hashes), 1) for count in word_stats),
        len(lines),
        *(count / max(len(lines), 1) for count in line_stats),
    ]
