"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

from pyspark.sql.functions import col

from cartledger.llm import queries
from cartledger.llm.personal_data import KINDS, has_identifier, find_identifiers
from cartledger.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan, read_rows, sample_folder, table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(spark, texts):
    detection_cols = find_identifiers(col("text")).alias("spans"), has_identifier(
        col("text")
    ).alias("has")
    rows = sorted(
        documents(spark, enumerate(texts)).select("doc_id", *detection_cols).collect()
    )
    assert [row.has for row in rows] == [bool(row.spans) for row in rows]
    return [[(s.kind, s.start, s.end) for s in row.spans] for row in rows]


def test_identifiers_match_reference_regexes_on_random_fragments(spark):
    fragments = [*"a@.+10 -é😀(_\n", "b.c", "25", "256"]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "10.0.0.1",
        "x@y.z",
        "0000000000007",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "+378282246310005"]
    assert collect_detected_spans(spark, texts) == [
        reference_spans(text) for text in texts
    ]


def test_detection_scales_to_long_tokens_and_many_identifiers(spark):
    texts = ["a" * 500_000 + " @", "1" * 500_000 + ".2", "x@y" + ".z" * 100_000]
    texts.append("é a@b.c" * 20_000)
    letter_spans, digit_spans, dotted_spans, repeated_spans = collect_detected_spans(
        spark, texts
    )
    assert (letter_spans, digit_spans, dotted_spans) == (
        [],
        [],
        [("email", 0, 200_003)],
    )
    assert repeated_spans == [("email", 7 * n + 2, 7 * n + 7) for n in range(20_000)]


def test_quasi_identifiers_are_generalised_or_removed(spark, many_partitions):
    # Many words share a prefix with Zoltan and none with Quixby. Oslo also occurs without the email address.
    texts = [
        f"write to Zoltan Quixby in Oslo at ZQ@example.org{"." * n}" for n in range(3)
    ]
    texts += ["Aardvarks write to Loner at one@example.org"] * 5
    texts += [f"write to the zoo in Oslo at noon, note{n}" for n in range(300)]
    result_df = sanitise(documents(spark, enumerate(texts)))
    by_id = dict(result_df.select("doc_id", "sanitised").collect())
    assert by_id[0].text == "write to zo* [REMOVED] in Oslo at [EMAIL]"
    assert [(s.kind, s.start, s.end) for s in by_id[0].spans] == [
        ("generalised", 9, 15),
        ("removed", 16, 22),
        ("email", 34, 48),
    ]
    assert by_id[3].text == "Aardvarks write to [REMOVED] at [EMAIL]"
    assert all(by_id[n] == (texts[n], []) for n in range(8, len(texts)))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def reference_disclosures(texts, policy):
    """Return the terms in each text that disclose one of its entities, using document-level PMI."""
    entities = [set(re.findall(r"\S+@\S+", text)) for text in texts]
    terms = [
        set(text.split()) - doc_entities for text, doc_entities in zip(texts, entities)
    ]

    def discloses_entity(term, entity):
        term_docs = {n for n, doc_terms in enumerate(terms) if term in doc_terms}
        entity_docs = {
            n for n, doc_entities in enumerate(entities) if entity in doc_entities
        }
        shared_docs = term_docs & entity_docs
        pmi = math.log2(
            len(texts) * len(shared_docs) / len(term_docs) / len(entity_docs)
        )
        cooccurrences = len({texts[n] for n in shared_docs})
        meets_threshold = pmi >= policy.disclosure * math.log2(
            len(texts) / len(entity_docs)
        )
        return (
            meets_threshold
            and cooccurrences >= 2
            and cooccurrences * pmi >= policy.min_evidence
        )

    return [
        {t for t in ts for e in es if discloses_entity(t, e)}
        for ts, es in zip(terms, entities)
    ]


def sanitised_terms(spark, texts, policy):
    rows = (
        sanitise(documents(spark, enumerate(texts)), policy).orderBy("doc_id").collect()
    )
    return [
        {
            row.text[span.start : span.end]
            for span in row.sanitised.spans
            if span.kind != "email"
        }
        for row in rows
    ]


def test_disclosures_match_reference_with_skewed_entity(spark):
    rng, texts = random.Random(5), []
    for doc_id in range(240):
        people = rng.sample(range(1, 25), rng.randrange(3)) + [0] * (doc_id % 3 == 0)
        words = [f"w{rng.randrange(300)}" for _ in range(8)]
        words += [f"name{person}" for person in people if rng.random() < 0.7]
        texts.append(
            " ".join([*words, *(f"p{person}@example.org" for person in people)])
        )
    texts += texts[:30]
    policy = SanitisationPolicy(disclosure=0.77, neighbours=0, min_evidence=9.1)
    actual = sanitised_terms(spark, texts, policy)
    assert actual == reference_disclosures(texts, policy)
    assert "name0" in set().union(*actual)


def test_finds_all_disclosures_in_document_with_many_recurring_entities(spark):
    entries = [f"name{person} p{person}@example.org" for person in range(200)]
    texts = [" ".join(["staff", *entries]), *(f"ask {entry}" for entry in entries)]
    policy = SanitisationPolicy(neighbours=0, min_evidence=9)
    actual = sanitised_terms(spark, texts, policy)
    assert actual == reference_disclosures(texts, policy)
    assert len(actual[0]) == 200


def test_distant_cooccurrences_count_for_neighbouring_terms_regardless_of_min_texts(
    spark,
):
    texts = ["zoltan zq@example.org", "zoltan is not here zq@example.org"]
    texts += [f"is not here {n}" for n in range(30)]
    actual = sanitised_terms(
        spark, texts, SanitisationPolicy(neighbours=1, min_texts=3)
    )
    assert actual[0] == actual[1] == {"zoltan"}


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (None, "€ +378282246310005!")]
    input_df = with_conflicting_columns(
        documents(spark, rows), "sanitised_terms", "found"
    )
    result_df = sanitise(input_df)
    changed_rows = [
        row for row in result_df.collect() if row.sanitised.text != (row.text or "")
    ]
    assert [row.sanitised.text for row in changed_rows] == ["€ [PHONE]!"]
    assert result_df.count() == len(rows)
    assert_passed_through(result_df, input_df, ["sanitised"])


def test_overwrites_existing_output_column_in_redacted_and_clean_rows(spark):
    rows = [
        (7, "a@example.org", "first"),
        (8, "nothing here", "second"),
        (9, None, "third"),
    ]
    result_df = sanitise(table(spark, "sanitised int, text string, note string", rows))
    assert result_df.columns == ["sanitised", "text", "note"]
    texts = dict(result_df.select("note", "sanitised.text").collect())
    assert texts == {"first": "[EMAIL]", "second": "nothing here", "third": ""}


def test_long_contact_list_is_fully_sanitised(spark):
    contact_list = " ".join(f"éname{n} p{n}@example.org" for n in range(8000))
    result_df = sanitise(documents(spark, [(1, contact_list), (2, "énorme")])).where(
        "doc_id = 1"
    )
    assert result_df.first().sanitised.text == " ".join(["én* [EMAIL]"] * 8000)


def test_empty_table(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_job_matches_reference_spans_and_reports_none_for_clean_documents(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_folder(), "documents")
    }
    rows = queries.personal_data_spans(spark, sample_folder()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row[f"n_{k}"] for k in KINDS] == [
            sum(s.startswith(k) for s in base_spans) for k in KINDS
        ]
        assert [
            span for span in row.spans.split(",") if span.startswith(KINDS)
        ] == base_spans
        assert base_spans or not row.spans
