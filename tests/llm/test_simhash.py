"""Test SimHash fingerprints and near-duplicate clusters against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from edgewise.llm import simhash
from edgewise.llm.components import connected_components
from tests.llm import corpus


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += [
                    other
                    for other, bits in fingerprints.items()
                    if (bits ^ fingerprints[node]).bit_count() <= max_distance
                ]
    return component_ids


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        corpus.generate_prose(rng, rng.choice([1, 3, 4, 5, 400])) for _ in range(30)
    ]
    texts += [f"{text} extra" for text in texts] + [
        "ÄB\x0bcd\u00a0e",
        "Äb cd\u00a0E",
        "äb cd\u00a0e",
        None,
        " \n",
    ]
    actual = corpus.collect_by_id(
        simhash.near_duplicates(corpus.documents(spark, texts))
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected_groups = reference_groups(fingerprints)
    assert {doc_id: row.fingerprint for doc_id, row in actual.items()} == {
        doc_id: f"{bits:016x}" for doc_id, bits in fingerprints.items()
    }
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == expected_groups
    assert len(set(expected_groups.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize("tile_size, shelf_size", [(4096, 2**19), (16, 2**19), (4, 50)])
def test_tiling_and_blocking_preserve_clusters(spark, tile_size, shelf_size):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, 0b1111, 0b11111 << 20]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([0, 1, 4, 4, 4, 4, 5]))
        )
        fingerprints.append(
            rng.getrandbits(64) if rng.random() < 0.1 else fingerprints[-1] ^ flip_mask
        )
    rng.shuffle(fingerprints)
    fingerprints_df = corpus.table(
        spark,
        list(enumerate(np.array(fingerprints, np.uint64).view(np.int64))),
        "id long, bits long",
    )
    clusters_df = simhash.cluster_fingerprints(
        fingerprints_df, 4, tile_size, shelf_size
    )
    assert {
        row.id: row.component_id for row in clusters_df.collect()
    } == reference_groups(dict(enumerate(fingerprints)))


@pytest.mark.parametrize("n_fingerprints", [10**6, 10**10, 10**13])
def test_at_least_one_blocking_mask_excludes_any_four_flipped_bits(n_fingerprints):
    rng = random.Random(3)
    masks = simhash.build_blocking_masks(n_fingerprints, 4, 2**19)
    assert all(n_fingerprints >> (mask % 2**64).bit_count() <= 2**22 for mask in masks)
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(4).sample(range(200), 200)
    edges_df = corpus.table(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, target long",
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 200)
    ]


def test_handles_edge_case_rows(spark):
    edge_case_df = corpus.make_edge_case_documents(spark)
    actual = simhash.near_duplicates(edge_case_df).collect()
    expected_groups = {
        9001: 9001,
        9002: 9001,
        9003: 9003,
        9004: 9004,
        9005: 9005,
        None: 9001,
    }
    assert (
        len(actual) == len(corpus.EDGE_CASE_ROWS)
        and {row.doc_id: row.component_id for row in actual} == expected_groups
    )
    deduplicated_df = simhash.drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [9001, 9003, 9004, 9005]


def test_handles_empty_table(spark):
    assert simhash.near_duplicates(corpus.documents(spark, [])).collect() == []
