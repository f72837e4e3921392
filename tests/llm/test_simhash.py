from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfloom.llm import queries, simhash
from shelfloom.llm.bk_trees import build_trees, search_trees
from shelfloom.llm.components import component_roots
from shelfloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_links,
)
from tests.llm.corpus import create_documents_df, generate_text, read_table_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if shingle],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def cluster_by_hamming_distance(fingerprints, radius=3):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return connected_components(fingerprints, edges)


def brute_force_clusters(rows):
    hashed = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = cluster_by_hamming_distance({fingerprint for _, fingerprint in hashed})
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in hashed if row[0] is not None):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return Counter(
        (doc_id, fingerprint, min_doc_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in hashed
    )


def generate_fingerprint_chains(count):
    """Generate chains of fingerprints by flipping one to five bits of an earlier fingerprint."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 9, 64])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = generate_fingerprint_chains(500)
    offsets = np.array([0, 1, 200, len(fingerprints)])
    tree_ids = np.arange(len(fingerprints)) % 3
    hits = search_trees(
        fingerprints,
        offsets,
        build_trees(fingerprints, offsets),
        fingerprints,
        tree_ids,
        radius,
    )
    assert sorted(pair for batch in hits for pair in zip(*batch)) == [
        (probe, node)
        for probe, tree_id in enumerate(tree_ids)
        for node in range(offsets[tree_id], offsets[tree_id + 1])
        if (int(fingerprints[probe] ^ fingerprints[node]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_skewed_cells_preserve_components_with_and_without_broadcast(request, session):
    fingerprints = generate_fingerprint_chains(400).tolist()
    df = request.getfixturevalue(session).createDataFrame(
        zip(fingerprints), "fingerprint bigint"
    )
    edges = spanning_links(df.coalesce(2), radius=3, shard_size=8).collect()
    assert connected_components(fingerprints, edges) == cluster_by_hamming_distance(
        fingerprints
    )


def test_splitting_oversized_cells_keeps_near_duplicates_colocated(spark):
    rng = random.Random(3)
    variable_bits = [*range(12), *range(52, 64)]
    unsigned_fingerprints = {
        sum(1 << bit for bit in rng.sample(variable_bits, 4)) for _ in range(600)
    }
    fingerprints = (
        np.array(sorted(unsigned_fingerprints), np.uint64).view(np.int64).tolist()
    )
    df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint").coalesce(2)
    assignments = simhash._assign_cells(df, radius=3, shard_size=6).collect()
    assert (
        max(Counter(row.cell for row in assignments).values()) <= 6 * simhash.MAX_SHARDS
    )

    cells = defaultdict(set)
    for row in assignments:
        cells[row.fingerprint].add(row.cell)
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert edges and all(cells[a] & cells[b] for a, b in edges)


def test_component_roots_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200) if leaf != 150],
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(component_roots(edges_df).collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_edge_case_rows_match_brute_force(scattered):
    base_text = generate_text(1, 400)
    rows = [
        *[
            (5, None),
            (4, ""),
            (6, " \t\n"),
            (7, "One"),
            (8, "oNE"),
            (9, "É b"),
            (10, "é b"),
        ],
        *[
            (11, "a\xa0b\x1fc d"),
            (12, "a b c d"),
            (13, "a\vb\fc\r\nd"),
            (14, generate_text(2, 40_000)),
        ],
        *[
            (20 + variant, f"{base_text} {generate_text(variant, variant % 9)}")
            for variant in range(30)
        ],
        *[
            (None, base_text),
            (None, "lonely"),
            (60, "twice"),
            (60, "twice"),
            (60, "one"),
        ],
    ]
    actual = near_duplicate_groups(
        create_documents_df(scattered, rows, "id", "fingerprint")
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == brute_force_clusters(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 900)
    expected = [(1, text), (4, None), (6, "twice"), (None, text)]
    rows = [
        (3, f"{text} end"),
        *expected,
        (2, text.replace("a", "A")),
        (5, ""),
        (6, "twice"),
    ]
    actual = drop_near_duplicates(
        create_documents_df(spark, rows, "place", "component_id")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, "place", "component_id") for row in expected
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, medium_dir):
    expected = brute_force_clusters(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert sorted(queries.simhash_components(spark, medium_dir).collect()) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
