"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from talkmart.llm import anchors, queries, simhash
from talkmart.llm.components import find_connected_components
from tests.comparison import assert_rows
from tests.llm import corpus


def reference_fingerprint(text: str | None) -> int:
    words = corpus.whitespace_separated_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_int64(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_close_pairs(fingerprints, max_distance: int):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_clusters(rows) -> list[tuple]:
    hashes = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_hashes = {fp for _, fp in hashes}
    groups = reference_components(
        distinct_hashes, reference_close_pairs(distinct_hashes, 3)
    )

    def get_component_id(fp: int) -> int | None:
        return min(
            {doc_id for doc_id, h in hashes if h in groups[fp]} - {None}, default=None
        )

    return [(doc_id, fp, get_component_id(fp)) for doc_id, fp in hashes]


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 16), (1, 1024), (5, 1024)])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, tile_size):
    rng = random.Random(distance)

    def flip_bits(centre: int, num_bits: int) -> int:
        return to_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        )

    centres = [rng.getrandbits(64) for _ in range(400)]
    hashes = {
        flip_bits(centre, n) for centre in centres for n in (0, distance, distance + 1)
    }
    hashes |= {flip_bits(0, rng.randint(0, 4)) for _ in range(400)}
    df = corpus.frame(spark, "fingerprint bigint", zip(hashes))
    edges = anchors.find_hamming_edges(df, distance, tile_size).collect()
    assert reference_components(hashes, edges) == reference_components(
        hashes, reference_close_pairs(hashes, distance)
    )


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((199, leaf) for leaf in range(100, 199)),
        *((rng.randrange(-200, -100), rng.randrange(-200, -100)) for _ in range(60)),
    ]
    groups = reference_components({node for edge in edges for node in edge}, edges)
    roots = find_connected_components(
        corpus.frame(spark, "one bigint, other bigint", edges)
    )
    assert_rows(
        roots,
        [(node, min(group)) for node, group in groups.items() if node > min(group)],
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark, as_if_large):
    original = corpus.generate_text(7, 2000)
    rows = [
        *((doc_id, original) for doc_id in range(50, 80)),
        (40, original.upper().replace(" ", " \n")),
        (41, f"{original} Appended."),
        (42, "two words"),
        (43, "an even tie here"),
        *corpus.EDGE_CASE_ROWS,
    ]
    docs = corpus.documents(spark, rows)
    expected = [
        (doc_id, to_int64(fp), min_id)
        for doc_id, fp, min_id in reference_clusters(rows)
    ]
    assert_rows(simhash.find_groups(docs), expected)

    deduplicated = simhash.drop_near_duplicates(docs)
    corpus.assert_extra_columns_preserved(deduplicated)
    expected_ids = [40, 42, 43, 9001, 9004, 9005, 9006, 9006, None, -(2**62), 2**62]
    assert_rows(deduplicated.select("doc_id"), zip(expected_ids))


def test_drop_near_duplicates_handles_empty_table(spark):
    assert simhash.drop_near_duplicates(corpus.documents(spark, [])).collect() == []


def test_near_duplicate_groups_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in reference_clusters(rows)
    ]
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_find_groups_handles_empty_table(spark):
    groups = simhash.find_groups(corpus.documents(spark, []))
    assert (groups.columns, groups.collect()) == (
        ["doc_id", "fingerprint", "component_id"],
        [],
    )
