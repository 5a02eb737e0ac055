"""Small test corpora with synthetic words and languages."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.session import create_local_dataframe

SYLLABLES = {
    "north": ["sk", "ald", "ur", "hei", "mr", "fjo", "tt", "ek"],
    "south": ["ma", "li", "ñe", "co", "ra", "vi", "zó", "que"],
    "east": ["да", "ни", "ко", "ру", "ще", "во", "ль", "ты"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS",
    "É É\N{NO-BREAK SPACE}é ΣΑΣ İ \N{GRINNING FACE}x \x00 \x1c a\N{COMBINING ACUTE ACCENT}",
    "x" * 50_000,
    "same text again and again",
    "same text again and again",
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """a b bytes cell class component_id count entities fingerprint ids key label lang_pred
    n_tokens n_words node outer place row running score spans term terms text_hash total weight
    width word _salt _slice""".split()


def prose(seed: int, words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
