"""Near-duplicate detection using SimHash (Charikar, 2002) with Golay-code blocking keys.

Texts are read once, and only 64-bit fingerprints are shuffled to find the groups. Fingerprints are
deduplicated, joined on their blocking keys and verified by Hamming distance. Hot keys are split
into tiles, each of which emits a spanning forest instead of all its edges. This avoids quadratic
output for large groups of near duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightmart.llm.batches import batch_udf
from flightmart.llm.corpus import (
    document_key,
    read_documents,
    unique_column_name,
    sanitize_text,
)
from flightmart.llm.golay import GolayKeys
from flightmart.operators.components import connected_components
from flightmart.operators.joins import hot_keys_from_counts, lookup, disable_broadcast
from flightmart.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
# A key is hot if more than CROWDED fingerprints use it as home key. Tile sides are about TILE rows.
CROWDED, TILE = 16, 1024

_SEED = 42
_SHINGLE_BLOCK_SIZE = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` (up to 5) are connected, with no false
    negatives. A connected component's ID is its smallest ``doc_id``. A bit set in exactly half of
    the shingles resolves to 0. A text shorter than ``shingle_words`` is one shingle, and a null or
    blank text has fingerprint 0. Duplicate rows and rows with null IDs are preserved, extra columns
    are ignored, and empty input gives empty output.
    """
    grouped = _with_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest ID is kept (nulls last), with a row hash as the tiebreaker.
    """
    grouped = _with_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    *key_cols, rank_col = (
        unique_column_name(docs, name) for name in ("_id", "_hash", "_place")
    )
    representatives = (
        grouped.filter("identity = leader.identity")
        .select("identity.*")
        .toDF(*key_cols)
    )
    # Using plain columns as the key lets the window and the join share one shuffle of the texts.
    values = (
        document_key()["id"],
        document_key()["hash"],
        F.xxhash64(F.struct("*").cast("string")),
    )
    return (
        docs.withColumns(dict(zip([*key_cols, rank_col], values)))
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(rank_col)),
        )
        .filter(F.col(rank_col) == 1)
        .join(disable_broadcast(representatives.distinct()), key_cols, "left_semi")
        .drop(*key_cols, rank_col)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``source``, ``target``) edges spanning each cluster of distinct fingerprints."""
    keys = fingerprints.select("fingerprint").mapInArrow(
        partial(_generate_blocking_keys, GolayKeys(max_distance)),
        "key long, fingerprint long, home boolean",
    )
    home_rows = materialize(keys.filter("home").drop("home"))
    hot_keys = materialize(
        home_rows.groupBy("key").count().filter(F.col("count") > CROWDED)
    )
    edges = (
        disable_broadcast(
            home_rows.join(hot_keys, "key", "left_anti").toDF("key", "source")
        )
        .join(keys.select("key", F.col("fingerprint").alias("target")), "key")
        .filter(f"source < target AND bit_count(source ^ target) <= {max_distance}")
        .drop("key")
    )
    if hot_keys.isEmpty():
        return edges
    hot_key_rows = materialize(keys.join(hot_keys, "key", "left_semi"))
    return edges.unionByName(_find_edges_by_tile(hot_key_rows, max_distance))


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = batch_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    fingerprint = simhash_udf(sanitize_text()).alias("fingerprint")
    return materialize(
        docs.select("doc_id", document_key().alias("identity"), fingerprint)
    )


def _with_representatives(docs: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, holding the ``doc_id`` and ``identity`` of each group's first document."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "identity")
    fingerprints = materialize(
        docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("count")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    members = materialize(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("count")
    )
    members = _skew_aware_lookup(
        members.select("fingerprint", "component"), groups, "component"
    )
    representatives = fingerprints.join(members, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return lookup(
        docs,
        representatives,
        ["fingerprint"],
        hot=hot_keys_from_counts(fingerprints, ["fingerprint"]),
    )


def _skew_aware_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    return lookup(
        df, lookup_df.drop("count"), [key], hot=hot_keys_from_counts(lookup_df, [key])
    )


def _find_edges_by_tile(keys: DataFrame, max_distance: int) -> DataFrame:
    """Find edges per tile, pairing buckets of a key's home rows (bands) and all rows (stripes)."""
    sizes = keys.groupBy("key").agg(
        F.ceil(F.count_if("home") / TILE).alias("bands"),
        F.ceil(F.count("*") / TILE).alias("stripes"),
        F.count("*").alias("count"),
    )

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), F.col(count_col))

    def build_tile(band: Column, stripe: Column, is_home: bool) -> Column:
        return F.struct(
            band.alias("band"), stripe.alias("stripe"), F.lit(is_home).alias("as_home")
        )

    bands, stripes = (
        F.sequence(F.lit(0), F.col(count_col) - 1) for count_col in ("bands", "stripes")
    )
    probe_tiles = F.transform(
        bands, lambda band: build_tile(band, hash_bucket("stripes"), False)
    )
    home_tiles = F.transform(
        stripes, lambda stripe: build_tile(hash_bucket("bands"), stripe, True)
    )
    tiles = F.when(F.col("home"), F.concat(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )

    def build_forest(tile: pa.Table) -> pa.Table:
        return _spanning_forest(tile, max_distance)

    return (
        _skew_aware_lookup(keys, sizes, "key")
        .select("key", "fingerprint", F.inline(tiles))
        .groupBy("key", "band", "stripe")
        .applyInArrow(build_forest, "source long, target long")
    )


def _spanning_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    """Connect each fingerprint to the smallest one in its connected component within the tile."""
    nodes, node_ids = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    is_home = tile["as_home"].to_numpy()
    bits = nodes.view(np.uint64)
    home_ids = node_ids[is_home]
    probe_ids = node_ids[~is_home]
    left, right = np.nonzero(
        np.bitwise_count(bits[home_ids, None] ^ bits[probe_ids]) <= max_distance
    )
    left = home_ids[left]
    right = probe_ids[right]
    root = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    has_parent = root != np.arange(len(nodes))
    return pa.table({"source": nodes[root[has_parent]], "target": nodes[has_parent]})


def _generate_blocking_keys(
    keys: GolayKeys, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = keys.of(batch["fingerprint"].to_numpy())
        yield pa.record_batch(list(columns), ["key", "fingerprint", "home"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
        words = text.lower().split()
        shifted_words = [
            words[shift:] for shift in range(min(shingle_words, len(words)))
        ]
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(block := np.fromiter(islice(hashes, _SHINGLE_BLOCK_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(block.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(block)
        majority_bits[row] = 2 * bit_counts > num_shingles
    return pa.array(np.packbits(majority_bits).view(np.int64))
