"""Column expressions that detect PII: email and IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exists,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cartledger.llm.spans import let, find_matches


@dataclass(frozen=True)
class _IdentifierKind:
    pattern: str
    hint: Callable[[Column], Column]
    """Cheap prefilter with no false negatives."""
    valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]
    """Normalises a match so that different formats of the same entity compare equal."""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), has_valid_length_and_checksum)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_KINDS = {
    "email": _IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint=lambda text: text.contains("@"),
        valid=lambda _: lit(True),
        canonical=lower,
    ),
    "ip": _IdentifierKind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=lambda text: text.rlike(r"\.[0-9]"),
        valid=_is_ipv4_address,
        canonical=lambda value: value,
    ),
    "card": _IdentifierKind(
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=lambda text: text.rlike(r"[0-9][0-9\x20-]{11}"),
        valid=_is_card_number,
        canonical=_extract_digits,
    ),
    "phone": _IdentifierKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=lambda text: text.contains("+"),
        valid=lambda value: length(_extract_digits(value)).between(9, 15),
        canonical=_extract_digits,
    ),
}

KINDS = tuple(_KINDS)

_PREFILTER_PATTERN = "[0-9@]"


def has_identifier(text: Column) -> Column:
    """Check whether `find_identifiers` would match, without the cost of computing offsets."""

    def has_valid_match(kind: _IdentifierKind) -> Column:
        matches = regexp_extract_all(text, lit(kind.pattern), 0)
        return kind.hint(text) & exists(matches, lambda value: kind.valid(value))

    return text.rlike(_PREFILTER_PATTERN) & reduce(
        or_, map(has_valid_match, _KINDS.values())
    )


def find_identifiers(text: Column) -> Column:
    """Return the identifiers in `text`, sorted by `start` and then in `KINDS` order.

    Each has the offsets from `spans.find_matches`, its `kind`, and its normalised `entity`.
    Identifiers of different kinds may overlap. Matches that fail validation are dropped, and
    their substrings are not retried.
    """
    spans_by_kind = [
        _find_identifiers_of_kind(text, kind_name, order)
        for order, kind_name in enumerate(KINDS)
    ]
    return sort_array(concat(*spans_by_kind))


def _find_identifiers_of_kind(text: Column, kind_name: str, order: int) -> Column:
    kind = _KINDS[kind_name]
    spans = transform(
        find_matches(text, kind.pattern, kind.valid),
        lambda match: struct(
            match.start.alias("start"),
            lit(order).alias("order"),
            *(match[field].alias(field) for field in ("end", "byte_start", "byte_end")),
            lit(kind_name).alias("kind"),
            concat(lit(f"{kind_name}:"), kind.canonical(match.value)).alias("entity"),
        ),
    )
    return when(kind.hint(text), spans).otherwise(array())
