"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 ?!",
    "  padded \n\n with\tgaps  \n",
    "no break or\x85next\x1cline",
    "nul \x00 in the middle",
    "Ünïcödé İstanbul ǅ ﬁ é 小麦 🌾🌾",
    "<s> </s> <unk> <0x41> <|endoftext|> it's they'll 'S",
]

_SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri", "po", "ve", "du"],
    "bb": ["sch", "ung", "ei", "ber", "öh", "zt", "ach", "tz", "gen", "wür"],
    "cc": ["да", "но", "ски", "же", "ло", "пр", "ет", "ый", "ва", "ом"],
}


def generate_words(seed: object, num_words: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` words as twelve-word sentences, one per line."""
    words = generate_words(seed, num_words, language)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of three kinds of noise, selected by the seed."""
    noise_fns = [
        lambda word: word.upper() + "!!",
        lambda word: word + "$$$",
        lambda word: f"{word} {len(word) * 1234}",
    ]
    return " ".join(map(noise_fns[seed % 3], generate_words(seed, num_words)))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign ids to the texts and append edge-case texts, a very long text, a duplicate row and a null-id copy."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose("long", 30_000)], start=-2)
    )
    return [*rows, rows[1], (None, rows[0][1])]


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    *extra_columns: str,
    columns: str = TEXT_SCHEMA,
) -> DataFrame:
    """Create a multi-partition DataFrame with `extra_columns` set to the sentinel 'mine' to test name collisions."""
    return (
        create_df(spark, columns, rows)
        .repartition(3)
        .withColumns({name: lit("mine") for name in extra_columns})
    )


def columns_preserved(result: DataFrame, *names: str) -> bool:
    """Return whether the named columns still hold the sentinel value set by `create_corpus_df`."""
    table = result.toArrow()
    return all(set(table[name].to_pylist()) == {"mine"} for name in names)
