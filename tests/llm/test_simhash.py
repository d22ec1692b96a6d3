"""Test SimHash fingerprints, Golay keys and near-duplicate groups against brute-force results."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from flightmart.llm import simhash
from flightmart.llm.golay import GolayKeys
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    make_documents_df,
)
from tests.rows import make_df


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(num_nodes: int, edges) -> list[int]:
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def cluster_fingerprints(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_connected_components(len(fingerprints), edges)


def to_signed_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


@pytest.mark.parametrize("distance", range(6))
def test_neighbours_within_hamming_distance_match_a_home_key(distance):
    rng = Random(distance)
    golay_keys = GolayKeys(distance)
    bit_flips = list(combinations(range(64), distance)) if distance <= 3 else []
    bit_flips += [rng.sample(range(64), distance) for _ in range(10_000)]
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        centre_keys, _, is_home = golay_keys.of(to_signed_int64([centre]))
        neighbours = to_signed_int64([flip_bits(centre, bits) for bits in bit_flips])
        neighbour_keys, key_fingerprints, _ = golay_keys.of(neighbours)
        assert set(
            key_fingerprints[np.isin(neighbour_keys, centre_keys[is_home])]
        ) == set(neighbours)


def test_keys_of_unrelated_fingerprints_rarely_collide():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    keys, _, is_home = GolayKeys(3).of(fingerprints)
    assert np.isin(keys[~is_home], keys[is_home]).sum() < 200


def test_tiling_hot_keys_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 50)
    rng = Random(1)
    centre = rng.getrandbits(64) | 1 << 63
    bit_flips = [rng.sample(range(40, 64), rng.randint(1, 6)) for _ in range(600)]
    dense_cluster = {flip_bits(centre, bits) for bits in bit_flips}
    chain = [(1 << 3 * i) - 1 for i in range(20)]
    fingerprints = [*dense_cluster, *chain, *(rng.getrandbits(64) for _ in range(100))]
    node_ids = {
        value: i for i, value in enumerate(to_signed_int64(fingerprints).tolist())
    }
    edges = simhash.find_near_duplicate_edges(
        make_df(spark, "fingerprint long", [(fp,) for fp in node_ids]), 3
    ).collect()
    actual = find_connected_components(
        len(fingerprints), [(node_ids[a], node_ids[b]) for a, b in edges]
    )
    assert actual == cluster_fingerprints(fingerprints)


def test_groups_match_all_pairs_comparison(spark):
    original = generate_text("en", 1500, 0)
    near_duplicates = [f"{original} {generate_text('de', 3 * i, i)}" for i in range(40)]
    samples = [
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        "äöß",
        "ÄÖß",
        *near_duplicates,
        original.upper(),
    ]
    fingerprints = [compute_reference_simhash(text) for text in samples]
    groups_df = simhash.near_duplicate_groups(make_documents_df(spark, samples))
    groups = collect_by_id(groups_df, "fingerprint", "component_id")
    assert groups == list(
        zip(to_signed_int64(fingerprints).tolist(), cluster_fingerprints(fingerprints))
    )
    assert len(set(cluster_fingerprints(fingerprints))) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text("en", 50, 1)
    text_b = generate_text("en", 50, 2)
    rows = [
        (None, text_a, "a"),
        (7, text_a, "b"),
        (7, text_a, "b"),
        (8, text_a, "c"),
        (7, text_b, "d"),
    ]
    rows += [(None, "alone", "e"), (3, None, "f"), (4, " ", "g")]
    docs = make_df(spark, "doc_id long, text string, _place string", rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert sorted(row._place for row in deduplicated_df.collect()) == [
        "b",
        "d",
        "e",
        "f",
    ]


def test_simhash_groups_match_reference_on_stored_corpus(spark, tiny_dir):
    corpus = (
        pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    fingerprints = [compute_reference_simhash(text) for text in corpus["text"]]
    expected = [
        (f"{fp:016x}", corpus["doc_id"][root])
        for fp, root in zip(fingerprints, cluster_fingerprints(fingerprints))
    ]
    assert (
        collect_by_id(
            simhash.simhash_groups(spark, tiny_dir), "fingerprint", "component_id"
        )
        == expected
    )
