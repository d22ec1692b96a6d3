"""Document similarity digests based on the quartiles of hashed byte triplet counts.

The method follows TLSH (Oliver, Cheng and Chen, 2013), with a different hash and bucket count.
A five-byte window slides over the text, and six triplets of each window are counted in buckets.
A digest is lowercase hex: one byte each for a checksum, the logarithm of the length and two
quartile ratios, then two bits per bucket that encode the quartile of its count.
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.batches import batch_udf, byte_masks, count_patterns
from flightmart.llm.corpus import sanitize_text

_BUCKET_BITS = 10
BUCKETS = 2**_BUCKET_BITS
# Unrelated buckets score 13/8 on average, so a pair of digests rarely reaches this bound.
MAX_DIFFERENCE = 2 * BUCKETS

_TRIPLET_MASKS = byte_masks([(0, *offsets) for offsets in combinations(range(1, 5), 2)])
_LENGTH_STEPS_PER_DOUBLING = 4
# For each header byte: (weight per unit of difference, cap on the difference).
_HEADER_SCORES = ((1, 1), (BUCKETS // 32, 24), (BUCKETS // 128, 8), (BUCKETS // 128, 8))
_LOW_BITS_MASK = 0x55555555


def with_digest(
    docs: DataFrame, column: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the digest of a text column as ``name``, in one pass without a shuffle.

    Equal texts have equal digests, and null text is treated as empty. Texts of any length are
    supported; a count on a quartile boundary goes to the lower quartile. See the package docs for
    the handling of duplicate rows, other columns and empty tables.
    """
    digest_udf = batch_udf(docs.sparkSession, _compute_digests, "string")
    return docs.withColumn(name, digest_udf(sanitize_text(column)))


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests: 0 only if equal, and at most ``MAX_DIFFERENCE``.

    Each bucket contributes the distance between its two quartiles, doubled if they are the lowest
    and highest. Returns null if either digest is null.
    """
    header_score = F.lit(0).cast("long")
    for i, (weight, max_delta) in enumerate(_HEADER_SCORES):
        delta = F.abs(
            _parse_hex_field(left, 2 * i, 2) - _parse_hex_field(right, 2 * i, 2)
        )
        header_score += weight * F.least(delta, F.lit(max_delta))
    scores = F.zip_with(_bucket_groups(left), _bucket_groups(right), _group_difference)
    total = F.aggregate(scores, header_score, lambda acc, score: acc + score)
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(total, F.lit(MAX_DIFFERENCE))
    )


def likeness(left: Column, right: Column) -> Column:
    """Rescale ``difference`` to a similarity in [0, 1], where 1 means equal digests."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def _bucket_groups(digest: Column) -> Column:
    """Parse the digest body into integers that each pack sixteen 2-bit quartile codes."""
    body_start = 2 * len(_HEADER_SCORES)
    offsets = F.sequence(
        F.lit(body_start), F.lit(body_start + BUCKETS // 2 - 8), F.lit(8)
    )
    return F.transform(offsets, lambda offset: _parse_hex_field(digest, offset, 8))


def _group_difference(ours: Column, theirs: Column) -> Column:
    diff_bits = ours.bitwiseXOR(theirs)
    low = diff_bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
    both = low.bitwiseAND(high)
    # Both bits differ for the two middle quartiles (score 1) and the two outer ones (score 6).
    middle = both.bitwiseAND(ours.bitwiseXOR(F.shiftright(ours, 1)))
    weighted_bits = ((1, low), (2, high), (3, both), (-5, middle))
    return sum(weight * F.bit_count(bits) for weight, bits in weighted_bits)


def _parse_hex_field(digest: Column, offset: Column | int, num_digits: int) -> Column:
    # Slice as binary, since a string substring has to scan all preceding characters.
    hex_bytes = F.substring(digest.cast("binary"), offset + 1, num_digits)
    return F.conv(hex_bytes.cast("string"), 16, 10).cast("long")


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_digest(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    )


def _compute_digest(text: bytes) -> str:
    counts = count_patterns(text, _TRIPLET_MASKS, _BUCKET_BITS)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    q1, q2, q3 = quartiles.tolist()
    log_length = int(_LENGTH_STEPS_PER_DOUBLING * math.log2(1 + len(text)))
    ratios = [16 * quartile // max(q3, 1) for quartile in (q1, q2)]
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    return (
        bytes([zlib.crc32(text) & 0xFF, log_length, *ratios])
        + bytes(body.astype(np.uint8))
    ).hex()
