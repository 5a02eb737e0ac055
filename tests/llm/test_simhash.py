"""Tests for SimHash grouping against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from delaylab.llm.components import connected_components
from delaylab.llm.queries import load, simhash_groups
from delaylab.llm.simhash import SimHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_near_duplicate_pairs(fingerprints, max_distance=2):
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    }


def compute_reference_groups(docs):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in docs
    }
    component_ids = compute_reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_groups_match_brute_force_reference(spark):
    near_duplicates = [f"{prose(1, 900)} {prose(seed, 3)}" for seed in range(40)]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, prose(2, 30_000), *[prose(3)] * 25]
    groups = SimHash().groups(
        with_conflicting_columns(make_documents(spark, texts)).repartition(3)
    )
    expected = compute_reference_groups(enumerate(texts))
    assert [
        (doc_id, bits % 2**64, group)
        for doc_id, bits, group in collect_sorted_tuples(groups)
    ] == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 32), (2, 32), (3, 16), (4, 8), (2, 2)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    table, distance, segments
):
    rng, values = random.Random(distance), set()
    for centre in (0, 2**64 - 1, 2**63, rng.getrandbits(64)):
        for _ in range(40):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 30, 31, 32, 61, 62, 63], rng.randint(0, 4)
            )
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {
        node: value - (value >> 63 << 64) for node, value in enumerate(sorted(values))
    }
    simhash = SimHash(max_distance=distance, segments=segments)
    edges_df = simhash.links(
        table("node BIGINT, fingerprint BIGINT", fingerprints.items())
    )
    assert set(collect_sorted_tuples(edges_df)) == find_near_duplicate_pairs(
        fingerprints, distance
    )


def test_connected_components_handles_long_chains_and_large_stars(table):
    chain = random.Random(1).sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    expected = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table("x BIGINT, y BIGINT", edges * 2))
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [prose(1), None, prose(1).upper(), "", prose(2)])
    )
    deduplicated_df = SimHash().deduplicate(docs.union(docs))
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        docs.filter(F.col("doc_id").isin(0, 1, 4))
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplicate_keeps_group_representative_for_duplicate_ids(table):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (2, "B"),
        (3, "b"),
        (4, None),
        (4, None),
        (None, "c"),
    ]
    deduplicated_df = SimHash().deduplicate(table("doc_id BIGINT, text STRING", rows))
    assert collect_sorted_tuples(deduplicated_df) == [(1, "a"), (2, "B"), (4, None)]


def test_groups_preserve_duplicate_rows_and_null_ids_add_no_edges(table):
    docs = table(
        "doc_id BIGINT, text STRING", [(5, "a"), (5, "a"), (None, "a"), (None, "b")]
    )
    groups = collect_sorted_tuples(SimHash().groups(docs), "doc_id", "component_id")
    assert groups == [(None, None), (None, 5), (5, 5), (5, 5)]


def test_empty_input_produces_no_groups(spark):
    assert SimHash().groups(make_documents(spark, [])).count() == 0


def test_report_matches_reference_on_sample_corpus(spark, data_dir):
    expected = compute_reference_groups(
        collect_sorted_tuples(load(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert collect_sorted_tuples(simhash_groups(spark, data_dir)) == [
        (a, f"{b:016x}", c) for a, b, c in expected
    ]
