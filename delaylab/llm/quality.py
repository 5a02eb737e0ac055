"""A quality classifier built from a few interpretable rules over text statistics.

Statistics and rules are column expressions, so scoring is a single pass in the JVM with no Python
UDF, broadcast or shuffle, and also works on streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.rules import RuleEnsemble, RuleLearner
from delaylab.llm.samples import labelled_sample
from delaylab.llm.spans import let


@dataclass(frozen=True)
class QualityClassifier:
    """Rule-based text quality classifier. ``print(classifier.rules)`` shows the whole model."""

    rules: RuleEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 20_000,
        learner: RuleLearner = RuleLearner(),
    ) -> QualityClassifier:
        """Fit to the binary ``label_col`` using at most ``max_rows`` labelled texts.

        Only the text statistics are collected to the driver. Labels other than 0 and 1 are dropped.
        If either class is missing, the model predicts the smoothed positive rate for every text,
        or 0.5 if there are no examples.
        """
        sample = labelled_sample(docs, labels, label_col, max_rows)
        stats = F.inline(F.array(text_statistics(F.col("text"))))
        examples = (
            sample.select("doc_id", "label", "weight", stats)
            .toArrow()
            .sort_by("doc_id")
        )
        features = {
            name: examples[name].to_numpy() for name in examples.column_names[3:]
        }
        targets = examples["label"].to_numpy()
        weights = examples["weight"].to_numpy()
        return cls(learner.fit(features, targets, weights))

    def probability(self, text: Column) -> Column:
        return let(text_statistics(text), self.rules.probability)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that the whole text is of good quality.

        Null text is treated as empty. A statistic equal to a threshold counts as below it. Rows
        are scored independently, so duplicates get equal scores and empty input gives empty
        output. Other columns are preserved, but an existing ``score`` is overwritten.
        """
        return docs.withColumn("score", self.probability(F.col("text")))


def text_statistics(text: Column) -> Column:
    """Return language-agnostic features as a struct of finite doubles. A 0/0 ratio is 0."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def compute_statistics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        chars = parts["chars"]

        def char_ratio(char_class: str) -> Column:
            return ratio(
                chars - F.length(F.regexp_replace(text, f"[{char_class}]++", "")), chars
            )

        def duplicate_ratio(values: Column) -> Column:
            return ratio(
                F.size(values) - F.size(F.array_distinct(values)), F.size(values)
            )

        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        statistics = {
            "n_chars": chars,
            "n_words": F.size(words),
            "chars_per_word": ratio(chars, F.size(words)),
            "words_per_line": ratio(F.size(words), F.size(lines)),
            "repeated_word_share": duplicate_ratio(words),
            "repeated_line_share": duplicate_ratio(lines),
            "echoed_word_share": ratio(F.size(consecutive_repeats), F.size(words)),
            "capital_share": char_ratio(r"\p{Lu}"),
            "digit_share": char_ratio("0-9"),
            "punctuation_share": char_ratio(r"\p{Punct}"),
            "symbol_share": char_ratio(r"#$%&*+/<=>@\[\\\]^_`{|}~"),
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in statistics.items())
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(r"\S++"), 0).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.length(text).alias("chars"),
    )
    return let(parts, compute_statistics)
