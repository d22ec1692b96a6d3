"""Fuzzy join keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit segment is within Hamming distance 3 of one primary codeword, and within distance 4 of
at most five more. If two segments differ in one bit, the primary codeword of each is near the
other. If they differ in two, both are near the primary codeword of the segment between them.

Applying the pigeonhole principle twice extends this to fingerprints that differ in up to k bits.
One of k + 1 disjoint anchors matches exactly, and one of the two segments beside it differs in at
most k // 2 bits. A key combines an anchor's bits with the index of a codeword near such a segment:
28 bits for k = 3, where anchors alone would give 16.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 5

_SEGMENT_BITS, _CHECK_BITS = 23, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


class GolayKeys:
    """Key generator: two fingerprints within ``max_distance`` each emit a primary key of the other."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits.")
        self._max_distance = max_distance
        flips = [
            bits
            for weight in range(5)
            for bits in combinations(range(_SEGMENT_BITS), weight)
        ]
        errors = np.array([sum(1 << bit for bit in bits) for bits in flips])
        # Syndrome table: error patterns of up to four bits, in ascending order of Hamming weight.
        self._errors = np.full((2**_CHECK_BITS, 6), -1)
        next_slot = [0] * 2**_CHECK_BITS
        for error, syndrome in zip(errors, _compute_syndromes(errors)):
            self._errors[syndrome, next_slot[syndrome]] = error
            next_slot[syndrome] += 1

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return three parallel arrays: each key, its fingerprint, and whether it is primary."""
        bits = fingerprints.view(np.uint64)
        num_anchors = self._max_distance + 1
        anchor_width = min(64 // num_anchors, 64 - 2 * _SEGMENT_BITS)
        parts = []
        for table in range(2 * num_anchors):
            start = anchor_width * (table // 2)
            side = table % 2
            anchor = _extract_bits(bits, start, anchor_width)
            segment = _extract_bits(
                bits, start + anchor_width + side * _SEGMENT_BITS, _SEGMENT_BITS
            )
            errors = self._errors[_compute_syndromes(segment)]
            row, slot = np.nonzero(errors >= 0)
            index = (segment[row] ^ errors[row, slot]) >> _CHECK_BITS
            # If segments differ in two bits, their shared codeword may be primary for neither.
            is_primary = (slot == 0) | (self._max_distance > 3)
            parts.append(
                (table << 32 | anchor[row] << 12 | index, fingerprints[row], is_primary)
            )
        return tuple(np.concatenate(column) for column in zip(*parts))


def _extract_bits(values: np.ndarray, start: int, count: int) -> np.ndarray:
    """Extract ``count`` bits from position ``start``, wrapping around after the highest bit."""
    rotated = values >> start % 64 | values << -start % 64
    return (rotated & 2**count - 1).astype(np.int64)


def _compute_syndromes(segments: np.ndarray) -> np.ndarray:
    """Return each segment modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, _SEGMENT_BITS)):
        segments = segments ^ (segments >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return segments
