"""Redact PII and the quasi-identifiers that could disclose it, using only Spark SQL functions.

Protected entities are detected with regular expressions. A masked entity can still be
re-identified from a nearby word that rarely occurs elsewhere, so each such term's disclosure risk
is estimated from corpus statistics. Following Sánchez and Batet (2016), a term discloses an
entity if their pointwise mutual information (PMI) is at least the entity's information content
divided by ``alpha``. The term is then generalised to its prefix, or removed if the prefix also
discloses too much.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.spans import (
    SubstringFn,
    let,
    find_matches,
    drop_nested_spans,
    replace_spans,
    with_substring_fn,
)
from delaylab.operators.joins import with_lookup
from delaylab.operators.projection import with_columns_computed_once
from delaylab.sources.scratch import materialize

TERM = "term"
REMOVED = "[REMOVED]"

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_WORD = _WORD_CHARACTER + "++"
_STEM_LETTERS = 3


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of protected entity.

    A leftmost match of ``pattern`` is an entity if it passes ``is_valid``; an invalid match is
    not retried in a shorter form. Matches with the same ``identity`` are the same entity. Every
    match must contain a character from the class ``clue``, which is used as a cheap prefilter.
    """

    name: str
    pattern: str
    clue: str = r"\s\S"
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    passes_luhn = (
        F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic
# backtracking and regex stack overflows on long runs of letters or digits.
PII_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "0-9", _is_ip),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", "0-9", _is_card, _extract_digits),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", "0-9", _is_phone, _extract_digits),
)


@dataclass(frozen=True)
class Sanitiser:
    """Masks entities of the given ``kinds`` and the terms that disclose them.

    Probabilities are relative document frequencies. A term and an entity co-occur in a document
    if the whole term is within ``context_chars`` of a mention. Every such pair is tested, even if
    it appears in only one document, since most entities are mentioned only once. A larger
    ``alpha`` redacts more; at 1, only terms that never occur without their entity are redacted.
    """

    kinds: tuple[EntityType, ...] = PII_ENTITY_TYPES
    alpha: float = 1.25
    context_chars: int = 80

    def __post_init__(self) -> None:
        if not self.kinds or self.alpha < 1:
            raise ValueError(
                "There must be a kind to protect, and alpha must be at least 1"
            )

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add the ``sanitised`` text and the redacted ``spans``.

        A span has ``kind``, ``start``, ``end`` and ``replacement``. Entity spans come first,
        ordered by kind and start, and may overlap across kinds. Spans of kind ``term`` follow, one
        per occurrence of a term in a document where it co-occurs with an entity it discloses.
        For nested spans the outer one is replaced; ties go to the earlier kind.

        Documents without entities pass through unchanged and are never shuffled. Null text stays
        null and has no spans. Long text is searched in full. Duplicate rows count as separate
        documents and get identical results, and empty input gives an empty result. Other columns
        are preserved, except that existing ``spans`` or ``sanitised`` columns are replaced.
        """
        passthrough_names = (
            name for name in docs.columns if name.lower() not in ("spans", "sanitised")
        )
        passthrough_cols = (
            F.col("row")[name].alias(name) for name in passthrough_names
        )
        return self._annotated(docs).select(*passthrough_cols, "spans", "sanitised")

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Return the input rows and columns, with ``text`` redacted as in ``annotate``."""
        sanitised_row = F.col("row").withField("text", F.col("sanitised"))
        return self._annotated(docs).select(F.inline(F.array(sanitised_row)))

    def disclosures(self, docs: DataFrame) -> DataFrame:
        """Return the PMI (``bits``) and threshold (``limit_bits``) per ``term`` and ``entity``.

        A term ending in ``*`` represents all words with that prefix.
        """
        return self._disclosures(docs, self._neighbours(self._exposed(docs))).drop(
            "key"
        )

    def _annotated(self, docs: DataFrame) -> DataFrame:
        """Return each input row as a ``row`` struct, with its ``spans`` and ``sanitised`` text."""
        text = F.col("row.text")
        entities = F.col("entities")
        pii_docs_df = self._exposed(docs)
        cooccurrences_df = self._neighbours(pii_docs_df)
        # Allow for floating-point error so that terms exactly at the threshold are included.
        is_risky = (F.col("bits") >= F.col("limit_bits") - 1e-9) & (
            F.col("limit_bits") > 0
        )
        risky_pairs_df = materialize(
            self._disclosures(docs, cooccurrences_df).filter(is_risky)
        )
        join_keys = {"entity": F.col("entity"), "term": F.col("term")}
        doc_key = F.col("key")
        multi_doc_df = cooccurrences_df.filter(F.col("named") > 1)
        risky_terms_df = (
            with_lookup(
                multi_doc_df,
                risky_pairs_df.filter(doc_key.isNull()),
                join_keys,
                "risk",
                doc_key,
            )
            .filter(F.col("risk").isNotNull())
            .select("key", "term")
            .union(risky_pairs_df.filter(doc_key.isNotNull()).select("key", "term"))
            .groupBy("key")
            .agg(F.collect_set("term").alias("terms"))
        )
        entity_spans = F.transform(entities, lambda span: span.dropFields("entity"))
        all_spans = F.concat(entity_spans, _term_spans(text, F.col("terms")))
        outer_spans = drop_nested_spans(
            F.when(F.col("terms").isNull(), entity_spans).otherwise(all_spans)
        )
        outer_term_spans = F.filter("outer", lambda span: span["kind"] == TERM)
        redacted_df = with_columns_computed_once(
            pii_docs_df.join(risky_terms_df, "key", "left"), outer=outer_spans
        ).select(
            "row",
            F.concat(entity_spans, outer_term_spans).alias("spans"),
            replace_spans(text, F.col("outer")).alias("sanitised"),
        )
        unchanged_df = self._with_entities(docs).filter(F.size(entities) == 0)
        return redacted_df.union(unchanged_df.select("row", entity_spans, text))

    def _with_entities(self, docs: DataFrame) -> DataFrame:
        text = F.col("row.text")
        passes_prefilter = text.rlike(
            f"[{''.join(sorted({kind.clue for kind in self.kinds}))}]"
        )
        entity_spans = F.concat(*(_entity_spans(text, kind) for kind in self.kinds))
        entities = F.when(passes_prefilter, entity_spans).otherwise(F.array())
        return with_columns_computed_once(
            docs.select(F.struct("*").alias("row")), entities=entities
        )

    def _exposed(self, docs: DataFrame) -> DataFrame:
        """Return the documents that mention an entity, each with a unique surrogate ``key``."""
        pii_docs_df = self._with_entities(docs).filter(F.size("entities") > 0)
        return materialize(
            pii_docs_df.withColumn("key", F.monotonically_increasing_id())
        )

    def _neighbours(self, pii_docs_df: DataFrame) -> DataFrame:
        """Return the co-occurring ``term`` and ``entity`` pairs for each document ``key``.

        ``named`` is the entity's document frequency. Terms are exploded only after it is joined.
        """
        # Read one extra character to detect and drop words truncated by the context window.
        window_chars = self.context_chars + 1

        def extract_context(substring: SubstringFn, span: Column) -> Column:
            before = F.lpad(
                substring(span["start"] - window_chars, span["start"]),
                window_chars,
                " ",
            )
            after = F.rpad(
                substring(span["end"], span["end"] + window_chars), window_chars, " "
            )
            context = F.regexp_replace(
                F.concat_ws(" ", before, after), rf"^{_WORD}|{_WORD}\z", ""
            )
            return F.struct(
                span["entity"].alias("entity"), _distinct_terms(context).alias("terms")
            )

        contexts = with_substring_fn(
            F.col("row.text"),
            lambda substring: F.transform(
                "entities", lambda span: extract_context(substring, span)
            ),
        )
        mentions_df = materialize(
            pii_docs_df.select("key", F.inline(contexts))
            .groupBy("key", "entity")
            .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
        )
        entity_counts_df = materialize(mentions_df.groupBy("entity").count())
        joined_df = with_lookup(
            mentions_df,
            entity_counts_df,
            {"entity": F.col("entity")},
            "named",
            F.col("key"),
        )
        entity_doc_count = F.col("named.count").alias("named")
        term = F.explode("terms").alias("term")
        return materialize(joined_df.select("key", "entity", entity_doc_count, term))

    def _disclosures(self, docs: DataFrame, cooccurrences_df: DataFrame) -> DataFrame:
        """Compute the PMI and disclosure threshold for each entity-term pair.

        Pairs whose entity occurs in only one document skip aggregation and keep their ``key``.
        """
        entity = F.col("entity")
        term = F.col("term")
        entity_doc_count = F.col("named")
        single_doc_df = cooccurrences_df.filter(entity_doc_count == 1).withColumn(
            "count", F.lit(1)
        )
        multi_doc_df = materialize(
            cooccurrences_df.filter(entity_doc_count > 1)
            .groupBy(entity, entity_doc_count, term)
            .count()
        )
        pairs_df = single_doc_df.unionByName(multi_doc_df, allowMissingColumns=True)
        term_counts_df = materialize(
            docs.select(F.explode(_distinct_terms(F.col("text"))).alias("term"))
            .groupBy(term)
            .count()
            .join(materialize(pairs_df.select(term).distinct()), "term", "left_semi")
        )
        pairs_df = with_lookup(pairs_df, term_counts_df, {"term": term}, "used", entity)
        information_content = F.log2(docs.count() / entity_doc_count)
        p_entity_given_term = F.col("count") / F.greatest("used.count", "count")
        return pairs_df.select(
            "key",
            entity,
            term,
            F.col("count").alias("n_documents"),
            (information_content + F.log2(p_entity_given_term)).alias("bits"),
            (information_content / self.alpha).alias("limit_bits"),
        )


def _entity_spans(text: Column, kind: EntityType) -> Column:
    def to_span(match: Column) -> Column:
        entity = F.concat(F.lit(f"{kind.name}:"), kind.identity(match["value"]))
        return _make_span(kind.name, match, F.lit(f"[{kind.name.upper()}]")).withField(
            "entity", entity
        )

    valid_matches = F.filter(
        find_matches(text, kind.pattern), lambda match: kind.is_valid(match["value"])
    )
    return F.transform(valid_matches, to_span)


def _make_span(kind: str, match: Column, replacement: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _stem(word: Column) -> Column:
    """Generalise a word to its prefix plus ``*``; words too short to truncate are unchanged."""
    wildcard_prefix = F.concat(F.substring(word, 1, _STEM_LETTERS), F.lit("*"))
    return F.when(F.length(word) > _STEM_LETTERS, wildcard_prefix).otherwise(word)


def _distinct_terms(text: Column) -> Column:
    """Return the distinct lower-cased words in ``text`` and their stems."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0))
    return let(words, lambda words: F.array_union(words, F.transform(words, _stem)))


def _term_spans(text: Column, risky_terms: Column) -> Column:
    """Return redaction spans for words that match ``risky_terms`` directly or by stem."""

    def is_risky(match: Column) -> Column:
        word = F.lower(match["value"])
        return F.array_contains(risky_terms, word) | F.array_contains(
            risky_terms, _stem(word)
        )

    def to_span(match: Column) -> Column:
        is_stem_risky = F.array_contains(risky_terms, _stem(F.lower(match["value"])))
        return _make_span(
            TERM, match, F.when(is_stem_risky, REMOVED).otherwise(_stem(match["value"]))
        )

    return F.transform(F.filter(find_matches(text, _WORD), is_risky), to_span)
