"""A bit-sliced position index that compares a word with 64 others per machine instruction.

For a given position and character, a *slice* is a bitset of the words with that character at that position.
As a word is scanned, the recurrences of Wu and Manber (CACM 1992) update three bitsets: words that match exactly
so far, words with one substitution, and words with one insertion, which use the slices of the next position.
A *lane* compares one word against one 64-bit chunk of the bitsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from kithgraph.llm.tasks import offsets_within_runs

_LANE_BITS = 64
_LOW_BITS = np.array([(1 << count) - 1 for count in range(_LANE_BITS + 1)], np.uint64)
_LANES_PER_BATCH = 1 << 14


class _BitSlices:
    """Bit slices for one position, built from each word's character at that position."""

    def __init__(self, chars: np.ndarray):
        self._alphabet, rows = np.unique(chars, return_inverse=True)
        lanes, bits = np.divmod(np.arange(len(chars), dtype=np.uint64), _LANE_BITS)
        # The last row is an empty sentinel for characters that never occur at this position.
        self._sets = np.zeros((len(self._alphabet) + 1, int(lanes[-1]) + 1), np.uint64)
        np.add.at(self._sets, (rows, lanes), np.uint64(1) << bits)

    def of(self, chars: np.ndarray, words: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        """For each index in ``words``, return the given lane of the slice for its character in ``chars``."""
        rows = np.searchsorted(self._alphabet, chars)
        rows[self._alphabet.take(rows, mode="clip") != chars] = len(self._alphabet)
        return self._sets.take(rows[words] * self._sets.shape[1] + lanes)


def find_one_edit_pairs(
    chars: np.ndarray,
    is_longer: np.ndarray,
    block_starts: np.ndarray,
    allow_append: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield source and target row indices of words in the same block that differ by one substitution or insertion.

    ``chars`` has one row of code points per word. Only words flagged by ``is_longer`` use its last column.
    An insertion at the end of a word counts only if ``allow_append`` is set. Pairs of equal length are emitted
    in both directions. Results are yielded in batches of bounded size.
    """
    words, lanes, exact = _expand_to_lanes(
        np.flatnonzero(~is_longer), np.append(block_starts, len(chars))
    )
    replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
    for column, (current_slices, next_slices) in zip(
        chars.T, pairwise(map(_BitSlices, chars.T))
    ):
        char_matches = current_slices.of(column, words, lanes)
        first_mismatch = exact & ~char_matches
        exact &= char_matches
        replaced = replaced & char_matches | first_mismatch
        inserted = (inserted | first_mismatch) & next_slices.of(column, words, lanes)
        active = np.flatnonzero(exact | replaced | inserted)
        words, lanes, exact, replaced, inserted = (
            state[active] for state in (words, lanes, exact, replaced, inserted)
        )

    longer_mask = _BitSlices(is_longer).of(np.ones_like(is_longer), words, lanes)
    matches = (
        replaced & ~longer_mask
        | (inserted | exact if allow_append else inserted) & longer_mask
    )
    match_indices = np.flatnonzero(matches)
    for start in range(0, len(match_indices), _LANES_PER_BATCH):
        batch = match_indices[start : start + _LANES_PER_BATCH]
        match_bits = np.unpackbits(
            matches[batch].astype("<u8").view(np.uint8), bitorder="little"
        )
        hits, bits = np.divmod(np.flatnonzero(match_bits), _LANE_BITS)
        yield words[batch[hits]], lanes[batch[hits]] * _LANE_BITS + bits


def _expand_to_lanes(
    words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand ``words`` to one entry per lane that their block spans, with a bitmask of the block's words in it."""
    blocks = np.searchsorted(bounds, words, side="right") - 1
    first_lanes = bounds[blocks] // _LANE_BITS
    last_lanes = (bounds[blocks + 1] - 1) // _LANE_BITS
    counts = last_lanes - first_lanes + 1
    lanes, blocks = np.repeat(first_lanes, counts) + offsets_within_runs(
        counts
    ), np.repeat(blocks, counts)
    start_mask, end_mask = (
        _LOW_BITS.take(bounds[blocks + end] - lanes * _LANE_BITS, mode="clip")
        for end in (0, 1)
    )
    return np.repeat(words, counts), lanes, end_mask & ~start_mask
