"""Text classifier for bad versus neutral news, so untagged stories need not all default to bad.

The model is naive Bayes over hashed tokens. Training is a single aggregation, and feature hashing bounds the
model size regardless of vocabulary, so scoring needs no shuffle.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
)

from chokepoint.functions.numbers import array_literal
from chokepoint.plans.news.stories import is_bad_news
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import landed_since, read_table

# Default cutoff: tagged stories loaded before this time form the training set.
TRAINING_CUTOFF = datetime(2025, 6, 1)

NUM_WORD_FEATURES = 1 << 16

# The bias feature is present in every story, so its counts are the two class sizes.
_BIAS_FEATURE_INDEX = NUM_WORD_FEATURES

BAD_NEWS_MODEL = Dataset(
    "bad_news_model", "feature int, bad_stories bigint, neutral_stories bigint"
)


def train_model(stories: DataFrame) -> DataFrame:
    """Count the bad and neutral stories that contain each feature extracted from titles and descriptions."""
    features = stories.select(
        is_bad_news().alias("bad"), explode(_features()).alias("feature")
    )
    return features.groupBy("feature").agg(
        count_if("bad").alias("bad_stories"),
        count_if(~col("bad")).alias("neutral_stories"),
    )


def classify_stories(stories: DataFrame, model: DataFrame) -> DataFrame:
    """Add `bad_probability` and `predicted_bad`, based only on the title and description."""
    weights = array_literal(_log_odds(model), "double")
    log_odds = aggregate(
        _features(), lit(0.0), lambda acc, feature: acc + weights[feature]
    )
    scored = stories.withColumn("bad_probability", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("predicted_bad", col("bad_probability") >= 0.5)


def bad_news_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on the tagged stories loaded before `cutoff`, save the model, and classify all other stories."""
    columns = ["feed", "url", "title", "description", "tag", "loaded_at"]
    stories = read_table(spark, input_dir, "news_stories").select(columns)
    is_training_row = col("tag").isNotNull() & ~landed_since(cutoff)
    model = BAD_NEWS_MODEL.publish(
        train_model(stories.filter(is_training_row)), output_dir
    )
    return classify_stories(stories.filter(~is_training_row), model)


def _features() -> Column:
    tokens = regexp_extract_all(
        lower(concat_ws(" ", "title", "description")), lit(r"[\p{L}\p{N}]+"), 0
    )
    hashed_tokens = transform(
        tokens, lambda token: pmod(F.hash(token), NUM_WORD_FEATURES)
    )
    return array_union(hashed_tokens, array(lit(_BIAS_FEATURE_INDEX)))


def _log_odds(model: DataFrame) -> list[float]:
    """Return each feature's log-odds weight for bad news, with Laplace smoothing. Unseen features have weight 0."""
    table = model.toArrow()
    feature_indices = table["feature"].to_numpy()
    bad_counts = table["bad_stories"].to_numpy() + 1
    neutral_counts = table["neutral_stories"].to_numpy() + 1
    weights = np.zeros(NUM_WORD_FEATURES + 1)
    weights[feature_indices] = np.log(bad_counts / neutral_counts)
    is_word = feature_indices != _BIAS_FEATURE_INDEX
    if is_word.any():
        weights[feature_indices[is_word]] -= np.log(
            bad_counts[is_word].sum() / neutral_counts[is_word].sum()
        )
    return weights.tolist()
