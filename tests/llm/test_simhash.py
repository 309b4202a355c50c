"""Tests for SimHash near-duplicate clustering, checked against brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from tallymill.llm import jobs, simhash
from tallymill.llm.components import find_connected_components
from tests.support import assert_rows, collect_rows


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        matches = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in matches] + [
            {value}.union(*matches)
        ]
    return groups


def reference_simhash_dedup(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    for group in reference_clusters([value for _, value in fingerprints], 3):
        members = [member for member in fingerprints if member[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members)


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_spanning_edges_reproduce_brute_force_clusters(frame, distance):
    rng, fingerprints = random.Random(distance), set()
    for value in [0, 2**63, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(15):
            fingerprints.add(value - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    group_by_fingerprint = {value: frozenset([value]) for value in fingerprints}
    for left, right in collect_rows(
        simhash.find_spanning_edges(
            frame(list(zip(fingerprints)), "fingerprint bigint"), distance
        )
    ):
        merged = group_by_fingerprint[left] | group_by_fingerprint[right]
        group_by_fingerprint.update(dict.fromkeys(merged, merged))
    assert set(group_by_fingerprint.values()) == set(
        map(frozenset, reference_clusters(fingerprints, distance))
    )


def test_connected_components_of_path_and_star_graphs(frame):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
        (path[1], path[0]),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 300), 500)
    ]
    assert_rows(
        find_connected_components(frame(edges, "left bigint, right bigint")), expected
    )


def test_edge_case_rows(corpus, prose):
    long_text, short_text = prose(70_000), prose(30)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É b",
        "é b",
        long_text,
        f"{long_text} tail",
        "a b c d",
    ]
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, short_text),
        (None, short_text),
        (9, "a b c d"),
        (9, prose(9)),
    ]
    docs = corpus(rows)
    expected = list(reference_simhash_dedup(rows))
    groups = collect_rows(simhash.find_near_duplicate_groups(docs))
    assert_rows(
        [
            (doc_id, f"{value % 2**64:016x}", group_id)
            for doc_id, value, group_id in groups
        ],
        expected,
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "root"),
        [(doc_id, "extra") for doc_id in (0, 3, 5, 6, 7, 9, 9, None)],
    )


def test_job_matches_reference(spark, small_dir, small_docs):
    assert_rows(
        jobs.simhash_groups(spark, small_dir), reference_simhash_dedup(small_docs)
    )


def test_empty_input(corpus):
    assert collect_rows(simhash.find_near_duplicate_groups(corpus([]))) == []
