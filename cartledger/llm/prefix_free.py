"""Suffix sorting based on prefix-free parsing (Boucher et al., 2019).

A trigger is a byte window whose rolling hash falls below a threshold. A phrase spans from one
trigger to the end of the next, so identical text splits into identical phrases at any offset.
No phrase suffix longer than a trigger is a prefix of another. Text suffixes can therefore be sorted
by the remainder of their phrase, using the dictionary's suffix array, with ties broken by the
following phrases, using the parse's suffix array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartledger.llm.texts import sizes_to_offsets, get_parent_indices, concat_ranges

TRIGGER_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PrefixFreeParse:
    """Phrase boundaries for a batch of texts, as offsets into `data`, the concatenated texts."""

    data: bytes
    bounds: np.ndarray
    """Start offset of each text, followed by the end offset of the last."""
    texts: np.ndarray
    """Index of the text that contains each phrase."""
    starts: np.ndarray
    stops: np.ndarray
    """Start of the next phrase or end of the text. Earlier suffixes belong to this phrase."""
    closed: np.ndarray
    """Whether the phrase extends one trigger past its stop. False only for a text's last phrase."""

    @classmethod
    def of(cls, texts: list[bytes], modulus: int) -> PrefixFreeParse:
        """Split `texts` into phrases, with about one trigger per `modulus` windows."""
        data = b"".join(texts)
        bounds = sizes_to_offsets([len(text) for text in texts])
        # A window read as an integer is its own base-256 Karp-Rabin hash.
        windows = np.ndarray(
            max(len(data) - TRIGGER_BYTES + 1, 0), "<u8", data, strides=(1,)
        )
        triggers = np.flatnonzero(windows * _HASH_MULTIPLIER <= (2**64 - 1) // modulus)
        in_bounds = (
            triggers + TRIGGER_BYTES
            <= bounds[np.searchsorted(bounds, triggers, "right")]
        )
        split_points = np.union1d(bounds, triggers[in_bounds])
        starts = split_points[:-1]
        stops = split_points[1:]
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        return cls(data, bounds, text_idx, starts, stops, stops < bounds[text_idx + 1])

    @property
    def ends(self) -> np.ndarray:
        return self.stops + TRIGGER_BYTES * self.closed


@dataclass(frozen=True)
class SuffixOrder:
    """Suffixes in ascending order, each identified by a text index and an offset in that text."""

    texts: np.ndarray
    offsets: np.ndarray
    ranks: np.ndarray
    """Rank of the remainder of each suffix's phrase among the dictionary suffixes."""
    phrase_ends: np.ndarray
    """End offset of each text's first phrase in the parse's data."""


def sort_suffixes(parse: PrefixFreeParse, counts: np.ndarray) -> SuffixOrder:
    """Sort the first `counts` suffixes of each text, which must start in its first phrase."""
    spans = zip(parse.starts.tolist(), parse.ends.tolist())
    phrases = [parse.data[start:end] for start, end in spans]
    symbols = pc.rank(pa.array(phrases, pa.binary()), tiebreaker="dense").to_numpy()
    phrase_counts = np.bincount(parse.texts)
    first_phrase_idx = sizes_to_offsets(phrase_counts)[:-1]
    parse_ranks = np.append(compute_suffix_ranks(symbols, phrase_counts), 0)
    continuation_ranks = (
        parse_ranks[first_phrase_idx + 1] * parse.closed[first_phrase_idx]
    )

    _, unique_idx, dictionary_idx = np.unique(
        symbols[first_phrase_idx], return_index=True, return_inverse=True
    )
    dictionary = [phrases[i] for i in first_phrase_idx[unique_idx].tolist()]
    sizes = np.array([len(phrase) for phrase in dictionary])
    dictionary_ranks = compute_suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), sizes
    )

    text_idx = get_parent_indices(counts)
    offsets = concat_ranges(0, counts)
    ranks = dictionary_ranks[
        sizes_to_offsets(sizes)[dictionary_idx[text_idx]] + offsets
    ]
    order = np.argsort(ranks * len(parse_ranks) + continuation_ranks[text_idx])
    return SuffixOrder(
        text_idx[order], offsets[order], ranks[order], parse.ends[first_phrase_idx]
    )


def compute_suffix_ranks(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the 1-based inverse suffix array of concatenated sequences by prefix doubling.

    Suffixes end at their sequence boundary, and equal suffixes share a rank.
    """
    suffix_lengths = np.repeat(sizes, sizes) - concat_ranges(0, sizes)
    keys, num_classes, step = symbols, 0, 1
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        ranks += 1
        if len(unique_keys) == num_classes or step >= sizes.max(initial=0):
            return ranks
        num_classes = len(unique_keys)
        keys = ranks * (num_classes + 1) + np.roll(ranks, -step) * (
            suffix_lengths > step
        )
        step *= 2
