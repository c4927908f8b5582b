"""Interpretable quality rules: fixed base rules, and a decision list learned by sequential covering.

Uses only built-in Spark functions. Rules are learned from histograms that Spark aggregates over all
labelled rows, and are applied as a single CASE expression.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    flatten,
    left,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    rpad,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from chokepoint.llm.frames import materialize_and_free_shuffles, unique_column_name
from chokepoint.llm.text import WHITE_SPACE, WORD

BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Measures available to learned rules. All are integers, so threshold comparisons are exact.
MEASURES = {
    "symbols_per_1000_chars": "1000 * n_symbols DIV greatest(word_chars, 1)",
    "capitals_per_1000_chars": "1000 * n_capitals DIV greatest(word_chars, 1)",
    "digits_per_1000_chars": "1000 * n_digits DIV greatest(word_chars, 1)",
    "repeats_per_1000_words": "1000 * n_repeat_words DIV greatest(n_words, 1)",
    "repeats_per_1000_lines": "1000 * n_dup_lines DIV greatest(n_lines, 1)",
    "chars_per_10_words": "10 * word_chars DIV greatest(n_words, 1)",
    "words_per_line": "n_words DIV greatest(n_lines, 1)",
    "words": "n_words",
}


class Condition(NamedTuple):
    """A predicate that compares a measure with a threshold, using `>=` or `<`."""

    measure: str
    comparison: str
    threshold: int

    def __str__(self) -> str:
        return f"{self.measure} {self.comparison} {self.threshold}"

    def holds(self) -> Column:
        return expr(f"{MEASURES[self.measure]} {self.comparison} {self.threshold}")


# A rule rejects the documents that meet all of its conditions.
Rule = tuple[Condition, ...]


class _RuleCoverage(NamedTuple):
    bad: int
    good: int

    @property
    def precision(self) -> float:
        return self.bad / (self.bad + self.good)


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Add document-level count columns. A null text is treated as empty and gets zeros.

    The columns are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`, `n_digits`, `n_lines`
    (non-blank lines), `n_dup_lines` (those that duplicate an earlier line) and `n_repeat_words` (words in any trigram
    that occurs more than once in the text).
    """
    text = coalesce("text", lit(""))
    temp_cols = [
        unique_column_name(docs, name) for name in ("_words", "_lines", "_trigrams")
    ]
    words, lines, trigrams = map(col, temp_cols)
    array_exprs = (
        regexp_extract_all(text, lit(WORD), 0),
        F.filter(F.split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""),
        _sorted_trigrams(words),
    )
    for name, array_expr in zip(temp_cols, array_exprs):
        # The explode generator stops the optimiser from inlining the array expression into the functions that index it.
        docs = docs.withColumn(name, explode(array(array_expr)))
    counts = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, trigrams),
    }
    return docs.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    ).drop(*temp_cols)


def learn_rules(
    labelled_df: DataFrame,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn an ordered list of rules that separate `quality` 0 from 1, using the output of `compute_document_metrics`.

    Each rule is grown on two thirds of the rows by greedily adding the condition with the highest FOIL gain, then
    pruned to the prefix that performs best on the held-out third. The rows it covers are removed before the next rule
    is grown. Learning stops at the first rule that covers fewer than `min_support` bad rows or is below `min_precision`.

    Rows with other or null labels, and rows that fail the base rules, are ignored. Rows are not deduplicated.
    Ties in gain go to the measure listed first, then to the lower threshold. Empty input produces no rules.
    """
    examples = labelled_df.filter(
        col("quality").isin(0, 1) & ~expr(BASE_FAILURE)
    ).select(
        *(
            _floor_to_two_significant_digits(expr(measure)).alias(name)
            for name, measure in MEASURES.items()
        ),
        (col("quality") == 0).alias("bad"),
        (pmod(xxhash64("doc_id"), lit(3)) > 0).alias("growing"),
    )
    uncovered_df = materialize_and_free_shuffles(examples.hint("rebalance"))
    rules = []
    while len(rules) < max_rules and (
        unpruned_rule := _grow_rule(uncovered_df.filter("growing"), max_conditions)
    ):
        rule, coverage = _prune_rule(uncovered_df, unpruned_rule)
        if coverage.bad < min_support or coverage.precision < min_precision:
            break
        rules.append(rule)
        uncovered_df = uncovered_df.filter(f"NOT ({format_rule(rule)})")
    return rules


def format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the description of the first matching rule, or null if none match."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        predicate = lit(True)
        for condition in rule:
            predicate &= condition.holds()
        case_expr = case_expr.when(predicate, format_rule(rule))
    return case_expr


def apply_rules(metrics_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed`, the first `failed_rule` and `kept` to every row from `compute_document_metrics`."""
    base_failed = expr(BASE_FAILURE)
    failed_rule = first_matching_rule(rules)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "failed_rule": failed_rule,
            "kept": ~base_failed & failed_rule.isNull(),
        }
    )


def _sorted_trigrams(words: Column) -> Column:
    """Pack each trigram's hash (high bits) and offset (low bits) into a bigint, and sort so duplicates are adjacent."""
    offset_bits = F.length(F.bin(size(words)))
    packed_trigrams = transform(
        array(call_function("shiftleft", lit(-1).cast("bigint"), offset_bits)),
        lambda hash_mask: transform(
            F.slice(words, 3, size(words)),
            lambda third_word, i: xxhash64(words[i], words[i + 1], third_word)
            .bitwiseAND(hash_mask)
            .bitwiseOR(i),
        ),
    )
    return sort_array(packed_trigrams[0])


def _count_repeated_words(words: Column, trigrams: Column) -> Column:
    """Count the words in duplicate trigrams, comparing adjacent entries of `trigrams` by hash and then word by word."""

    def count_covered_words(offset_mask: Column) -> Column:
        def get_pair_starts(i: Column) -> Column:
            return array(
                *(
                    trigrams[j].bitwiseAND(offset_mask).cast("int") + 1
                    for j in (i, i + 1)
                )
            )

        hash_matches = transform(
            F.slice(trigrams, 2, size(trigrams)),
            lambda next_trigram, i: when(
                next_trigram <= trigrams[i].bitwiseOR(offset_mask), get_pair_starts(i)
            ),
        )
        exact_matches = F.filter(
            array_compact(hash_matches),
            lambda pair: F.slice(words, pair[0], 3) == F.slice(words, pair[1], 3),
        )
        positions = transform(
            flatten(exact_matches), lambda start: array(start, start + 1, start + 2)
        )
        return size(array_distinct(flatten(positions)))

    offset_bits = F.length(F.bin(size(words)))
    return transform(
        array(call_function("shiftleft", lit(1).cast("bigint"), offset_bits) - 1),
        count_covered_words,
    )[0]


def _floor_to_two_significant_digits(value: Column) -> Column:
    """Round a count down to two significant digits, which limits a histogram to 90 bins per power of ten."""
    digits = value.cast("string")
    return rpad(left(digits, lit(2)), F.length(digits), "0").cast("bigint")


def _grow_rule(df: DataFrame, max_conditions: int) -> Rule:
    """Add up to `max_conditions` conditions, stopping when no good rows are covered or no split has positive gain."""
    rule = ()
    while len(rule) < max_conditions:
        gain, condition, coverage = max(
            _iter_candidate_splits(df),
            key=lambda split: split[0],
            default=(0, None, None),
        )
        if gain <= 0:
            break
        rule = (*rule, condition)
        df = df.filter(str(condition))
        if not coverage.good:
            break
    return rule


def _iter_candidate_splits(
    df: DataFrame,
) -> Iterator[tuple[float, Condition, _RuleCoverage]]:
    """Yield the FOIL gain, condition and coverage of each candidate split between adjacent values of a measure."""
    grouped = df.unpivot("bad", list(MEASURES), "measure", "value").groupBy(
        "measure", "value"
    )
    histograms = defaultdict(list)
    for measure, *counts in sorted(
        grouped.agg(count_if("bad"), count_if(~col("bad"))).collect()
    ):
        histograms[measure].append(counts)
    for measure in MEASURES:
        bins = histograms[measure]
        total = _RuleCoverage(
            sum(bad for _, bad, _ in bins), sum(good for _, _, good in bins)
        )
        below = _RuleCoverage(0, 0)
        for (value, bad, good), (next_value, _, _) in zip(bins, bins[1:]):
            below = _RuleCoverage(below.bad + bad, below.good + good)
            above = _RuleCoverage(total.bad - below.bad, total.good - below.good)
            for comparison, coverage in ((">=", above), ("<", below)):
                if coverage.bad:
                    gain = coverage.bad * math.log2(
                        coverage.precision / total.precision
                    )
                    yield gain, Condition(
                        measure, comparison, _split_threshold(value, next_value)
                    ), coverage


def _split_threshold(lower: int, upper: int) -> int:
    """Return a bin edge roughly halfway between two non-empty bins."""
    midpoint = str((lower + upper + 1) // 2)
    edge = int(midpoint[:2].ljust(len(midpoint), "0"))
    return edge if edge > lower else upper


def _prune_rule(df: DataFrame, rule: Rule) -> tuple[Rule, _RuleCoverage]:
    """Return the shortest rule prefix with the lowest error on the held-out rows, and its coverage over all rows."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    predicates = ("bad", "NOT bad", "bad AND NOT growing", "NOT bad AND NOT growing")
    counts = df.agg(
        *(
            array(
                *(
                    count_if(expr(f"{format_rule(prefix)} AND {predicate}"))
                    for predicate in predicates
                )
            )
            for prefix in prefixes
        )
    ).first()
    prefix, (bad, good, _, _) = max(
        zip(prefixes, counts), key=lambda candidate: candidate[1][2] - candidate[1][3]
    )
    return prefix, _RuleCoverage(bad, good)
