"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only DataFrame operations.

Masking an identifier is not enough if its context allows re-identification. Every identifier names
a protected entity `c` with information content `IC = -log P(c)`, and a term `t` discloses
`PMI = log P(c, t) / (P(c) P(t))` of it, with all probabilities computed over the whole corpus. In a
document that mentions `c`, a term that discloses too large a fraction is generalised. If the
generalisation still discloses too much, the term is redacted.

For an entity mentioned in only one document, every rare word in that document would be flagged. The
term and entity must therefore also co-occur in several texts or appear close together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    first,
    flatten,
    least,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from cartledger.llm.personal_data import KINDS, has_identifier, find_identifiers
from cartledger.llm.rows import join_lookup, get_unused_column_name, text_or_empty
from cartledger.llm.spans import let, find_matches, merge_spans, replace_byte_ranges
from cartledger.operators.joins import join_summary
from cartledger.session import LARGE_ROW_WRITE_OPTIONS, delete_materialized, materialize

REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# Number of bytes searched for context terms on each side of an identifier.
_CONTEXT_BYTES = 200
# If a text has at most this many candidate terms, its other words are filtered out before the join.
_LISTED_TERMS = 256
# Approximate limit on entities paired with a text's terms in one row. Larger sets span several rows.
_ENTITIES_PER_CHUNK = 16


def stem(term: Column) -> Column:
    """Generalise a term to the class of terms with the same two-character prefix, e.g. `za*`."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Thresholds for detecting revealing terms, and the function used to generalise them."""

    disclosure: float = 0.9
    """Fraction of an entity's information content at which a term counts as revealing."""
    neighbours: int = 3
    """Number of terms on each side of an identifier that need no further evidence of association."""
    min_texts: int = 2
    """Minimum number of distinct texts in which other terms must co-occur with the entity."""
    min_evidence: float = 16.0
    """Bits of PMI, summed over those texts, below which co-occurrence is treated as chance."""
    generalise: Callable[[Column], Column] = stem
    """Maps a lowercase term to a broader class label, which must not itself be a valid term."""


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    output_col: str = "sanitised",
) -> DataFrame:
    """Add a struct column `output_col` with the sanitised `text` and the replaced `spans`.

    Spans use code point offsets into the original text, are sorted by `start`, and have an `end`, a
    `replacement` and a `kind`: one of `personal_data.KINDS`, `generalised` or `removed`. Documents
    without an identifier are never changed.

    Null text is treated as empty, and texts are never truncated. IDs are ignored; rows with equal
    text all count towards the probabilities and get the same result. Empty input returns no rows.
    Other columns are preserved, but an existing `output_col` is overwritten.
    """
    revealing_spans = _find_revealing_spans(
        documents.select(text_or_empty().alias("text")), policy
    )
    spans_col = get_unused_column_name(documents, f"{output_col}_terms")
    contains_identifier = has_identifier(text_or_empty())
    # Join only the documents that can contain revealing terms.
    joined = join_lookup(
        documents.filter(contains_identifier),
        _text_digest(text_or_empty()),
        revealing_spans,
        spans_col,
    )

    identifier_spans = transform(
        find_identifiers(text_or_empty()),
        lambda match: _build_span(
            match,
            match.order,
            match.kind,
            concat(lit("["), upper(match.kind), lit("]")),
        ),
    )
    joined = joined.withColumn(
        spans_col, sort_array(concat(identifier_spans, coalesce(spans_col, array())))
    )
    spans = col(spans_col)
    text = replace_byte_ranges(
        text_or_empty(), spans.byte_start, spans.byte_end, spans.replacement
    )
    output_spans = transform(
        spans, lambda span: span.dropFields("order", "byte_start", "byte_end")
    )
    sanitised = joined.withColumn(
        output_col, struct(text.alias("text"), output_spans.alias("spans"))
    )
    unchanged = struct(text_or_empty().alias("text"), array().alias("spans"))
    return sanitised.drop(spans_col).union(
        documents.filter(~contains_identifier).withColumn(output_col, unchanged)
    )


def _find_revealing_spans(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the spans of revealing terms (`value`) by text digest (`key`), for texts with any."""
    contains_identifier = has_identifier(col("text"))
    sensitive_texts = materialize(
        texts.filter(contains_identifier)
        .withColumn("found", find_identifiers(col("text")))
        .withColumn("rest", _mask_identifiers(col("text"), col("found")))
        .select(
            _text_digest(col("text")).alias("key"),
            "rest",
            array_distinct("found.entity").alias("entities"),
            _add_term_classes(_extract_context_terms(policy.neighbours), policy).alias(
                "near"
            ),
        )
        .groupBy("key")
        .agg(
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("rest", "entities", "near")),
        )
    )
    subject_texts = materialize(
        _with_subjects(sensitive_texts, policy), LARGE_ROW_WRITE_OPTIONS
    )
    other_texts = texts.filter(~contains_identifier).select("text", lit(1))
    corpus = sensitive_texts.select("rest", "copies").union(other_texts)
    disclosures = materialize(
        _find_disclosures(subject_texts, corpus, texts.count(), policy)
    )

    skip_prefilter = col("recurs") | (size("near") > _LISTED_TERMS)
    candidates = find_matches(
        col("rest"),
        _TERM_PATTERN,
        lambda word: skip_prefilter | array_contains("near", lower(word)),
    )
    occurrences = subject_texts.select(
        "key", "subjects", explode(candidates).alias("use")
    )
    term = lower("use.value")
    term_variants = occurrences.select(
        "key", "use", explode("subjects").alias("subject")
    ).select(
        "*", posexplode(array(term, policy.generalise(term))).alias("level", "term")
    )
    revealing_terms = (
        term_variants.join(disclosures, ["subject", "term"], "left_semi")
        .groupBy("key", "use")
        .agg(
            (F.min("level") == 0).alias("reveals"),
            (F.max("level") == 0).alias("class_is_safe"),
        )
        .filter("reveals")
    )
    generalised = when(col("class_is_safe"), policy.generalise(term))
    kind = when(generalised.isNull(), "removed").otherwise("generalised")
    span = _build_span(
        col("use"),
        lit(len(KINDS)),
        kind,
        coalesce(generalised, lit(REDACTION_PLACEHOLDER)),
    )
    spans = materialize(
        revealing_terms.groupBy("key").agg(collect_list(span).alias("value"))
    )
    delete_materialized(sensitive_texts, subject_texts, disclosures)
    return spans


def _with_subjects(sensitive_texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Group each text's entities into `subjects` and flag whether any `recurs` in other texts.

    Entities that appear in exactly the same texts have the same statistics and form one subject.
    This avoids pairing every address with every word across versions of a long address list. A
    text with many subjects is split into rows of a few each, which are repartitioned across tasks.
    """
    texts = sensitive_texts.withColumn(
        "pieces", ceil(size("entities") / _ENTITIES_PER_CHUNK)
    )
    mentions = texts.select(
        "key", "copies", "pieces", explode("entities").alias("entity")
    )
    subject = struct(
        bit_xor(xxhash64("key")).alias("id"), F.sum("copies").alias("documents")
    )
    entities = mentions.groupBy("entity").agg(
        subject.alias("subject"), count("*").alias("texts")
    )
    subjects = (
        join_summary(mentions, entities, "entity")
        .groupBy("key", pmod("subject.id", "pieces").alias("piece"))
        .agg(
            collect_set("subject").alias("subjects"),
            (F.max("texts") >= min(policy.min_texts, 2)).alias("recurs"),
        )
    )
    single_chunk = texts.filter("pieces = 1").drop("entities").join(subjects, "key")
    multi_chunk = texts.filter("pieces > 1").drop("entities").join(subjects, "key")
    return single_chunk.union(multi_chunk.repartition("key", "piece")).drop(
        "pieces", "piece"
    )


def _find_disclosures(
    subject_texts: DataFrame,
    corpus: DataFrame,
    num_documents: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return the (`subject`, `term`) pairs where the term or term class is too revealing."""
    terms = _add_term_classes(_terms(col("rest")), policy)
    distant_terms = when(col("recurs"), array_except(terms, "near"))
    terms_by_proximity = explode(
        create_map(lit(True), "near", lit(False), distant_terms)
    )
    cooccurrences = (
        subject_texts.select(
            "copies", "subjects", terms_by_proximity.alias("is_near", "terms")
        )
        .select("copies", "subjects", "is_near", explode("terms").alias("term"))
        .select("copies", "is_near", "term", explode("subjects").alias("subject"))
        .groupBy("subject", "term")
        .agg(count("*"), F.sum("copies"), bool_or("is_near"))
        .toDF("subject", "term", "texts", "together", "is_near")
        .filter(col("is_near") | (col("texts") >= policy.min_texts))
    )
    occurrences = corpus.select("copies", explode(terms).alias("term"))
    frequencies = occurrences.groupBy("term").agg(F.sum("copies").alias("count"))
    information_content = log2(num_documents / col("subject.documents"))
    pmi = information_content + log2(col("together") / col("count"))
    return (
        join_summary(cooccurrences, frequencies, "term")
        .filter((pmi > 0) & (pmi >= policy.disclosure * information_content))
        .filter(col("is_near") | (col("texts") * pmi >= policy.min_evidence))
        .select("subject", "term")
    )


def _terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _add_term_classes(terms: Column, policy: SanitisationPolicy) -> Column:
    def append_classes(distinct_terms: Column) -> Column:
        classes = transform(distinct_terms, lambda term: policy.generalise(term))
        return concat(distinct_terms, array_distinct(classes))

    return let(array_distinct(terms), append_classes)


def _extract_context_terms(num_terms: int) -> Column:
    """Extract up to `num_terms` terms from `rest` on each side of every identifier in `found`."""

    def get_adjacent_terms(text_bytes: Column, identifier: Column) -> Column:
        bytes_before = least(identifier.byte_start, lit(_CONTEXT_BYTES))
        before = _terms(
            substring(
                text_bytes, identifier.byte_start - bytes_before + 1, bytes_before
            ).cast("string")
        )
        after = _terms(
            substring(text_bytes, identifier.byte_end + 1, _CONTEXT_BYTES).cast(
                "string"
            )
        )
        return concat(
            F.slice(reverse(before), 1, num_terms), F.slice(after, 1, num_terms)
        )

    return let(
        col("rest").cast("binary"),
        lambda text_bytes: flatten(
            transform(
                "found", lambda identifier: get_adjacent_terms(text_bytes, identifier)
            )
        ),
    )


def _mask_identifiers(text: Column, identifiers: Column) -> Column:
    """Replace identifiers with spaces. Identifiers are ASCII, so all offsets are preserved."""
    byte_ranges = transform(
        identifiers,
        lambda match: struct(
            match.byte_start.alias("start"), match.byte_end.alias("end")
        ),
    )

    def replace_with_spaces(spans: Column) -> Column:
        spaces = transform(spans, lambda span: repeat(lit(" "), span.end - span.start))
        return replace_byte_ranges(text, spans.start, spans.end, spaces)

    return let(merge_spans(byte_ranges), replace_with_spaces)


def _build_span(
    match: Column, order: Column, kind: Column, replacement: Column
) -> Column:
    return struct(
        match.start.alias("start"),
        order.alias("order"),
        *(match[field].alias(field) for field in ("end", "byte_start", "byte_end")),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )


def _text_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))
