"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chokepoint.llm.frames import add_arrow_columns
from chokepoint.llm.text import code_points, iter_slices

UNDETERMINED = "und"

# Maximum size (languages x buckets) of the matrix that is collected and broadcast: 64 MiB of floats.
MAX_CELLS = 1 << 24

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes each character n-gram of up to `longest` characters to a bucket index.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """

    longest: int = 3
    bits: int = 17

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.bits <= 20:
            raise ValueError(
                "n-grams need a length of at least 1, and from 1 to 20 bits"
            )

    def grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, bucket indices) for each n-gram length. Texts without letters produce no n-grams."""
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        row_ids = np.repeat(
            np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
        )
        chars = _normalize_letters(code_points("".join(padded)))
        is_letter = chars != _SPACE
        row_starts = np.flatnonzero(np.diff(row_ids, prepend=len(padded)))
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[row_starts] = np.logical_or.reduceat(is_letter, row_starts)
        row_ids = row_ids[keep_mask]
        chars = chars[keep_mask]
        hashes = np.zeros(len(chars) + 1, np.uint32)
        for offset in range(min(self.longest, len(chars))):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ chars[offset:]
            ) * _GOLDEN_RATIO
            is_same_row = row_ids[offset:] == row_ids[: len(hashes)]
            yield row_ids[offset:][is_same_row], hashes[is_same_row] >> (32 - self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: the log prior and per-bucket log probabilities of each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher


def fit_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a naive Bayes model on the full `text` of each row, using `lang` as the label.

    Rows with a null in either column are ignored, and duplicates are counted each time. Empty input produces a model
    with no languages.

    N-gram counts are pre-aggregated per task and summed in Spark, so only the count matrix is collected. Raises
    ValueError if there are too many languages for the matrix to fit in `MAX_CELLS` cells.
    """
    examples = docs.select("text", "lang").dropna()
    num_buckets = 1 << hasher.bits
    doc_counts = dict(
        examples.groupBy("lang").count().limit(MAX_CELLS // num_buckets + 1).collect()
    )
    if len(doc_counts) * num_buckets > MAX_CELLS:
        raise ValueError(
            f"more than {MAX_CELLS // num_buckets} languages; hash n-grams to fewer bits"
        )
    languages = sorted(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language_offsets = {
            language: index * num_buckets for index, language in enumerate(languages)
        }
        totals = np.zeros(len(languages) * num_buckets, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch, batch["text"]):
                offsets = np.array(
                    [
                        language_offsets[language]
                        for language in chunk["lang"].to_pylist()
                    ]
                )
                for row_ids, bucket_ids in hasher.grams(chunk["text"]):
                    np.add.at(totals, offsets[row_ids] + bucket_ids, 1)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "grams": totals[cells]})

    partial_counts = examples.mapInArrow(count_ngrams, "cell bigint, grams bigint")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    )
    counts = np.zeros((len(languages), num_buckets))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["grams"].to_numpy()

    # Exclude buckets never seen in training so that they do not favor any language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(tuple(languages), log_priors, log_probabilities, hasher)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text as `lang_pred`, and its posterior probability as `score`.

    Ties are broken by language name in code point order. Null texts and texts without letters get `und` and a score
    of 0, as do all texts if the model has no languages. Rows are scored independently, so duplicates and null IDs
    need no special handling.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    hasher = model.hasher
    log_priors = model.log_priors
    languages = np.array(model.languages, object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(languages):
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        scores = np.repeat(log_priors[:, None], len(texts), axis=1)
        has_letter = np.zeros(len(texts), bool)
        for row_ids, bucket_ids in hasher.grams(texts):
            # Build a sparse text-by-bucket count matrix in coordinate (COO) format.
            cells, counts = np.unique(
                row_ids << hasher.bits | bucket_ids, return_counts=True
            )
            row_ids, bucket_ids = np.divmod(cells.astype(np.intp), 1 << hasher.bits)
            has_letter[row_ids] = True
            for language_scores, log_probabilities in zip(
                scores, broadcast_log_probs.value
            ):
                language_scores += np.bincount(
                    row_ids, counts * log_probabilities[bucket_ids], len(texts)
                )
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return (
            np.where(has_letter, languages[scores.argmax(axis=0)], UNDETERMINED),
            posterior * has_letter,
        )

    return add_arrow_columns(docs, predict, ["text"], "lang_pred string, score double")


def _normalize_letters(chars: np.ndarray) -> np.ndarray:
    """Lowercase the letters in an array of code points and replace all other characters with spaces."""
    lookup = np.zeros(chars.max() + 1, np.uint32)
    lookup[chars] = 1
    for code_point in np.flatnonzero(lookup):
        char = chr(code_point)
        lookup[code_point] = ord(char.lower()[0]) if char.isalpha() else _SPACE
    return lookup[chars]
