import random
import re

import pytest
import xxhash

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    read_documents,
    sort_rows,
    generate_text,
    create_docs_df,
    with_edge_case_rows,
)
from tests.support import create_df, rows
from threadscope.llm import plans
from threadscope.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    cluster_by_simhash,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in components[source]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(fingerprints, radius: int = 3) -> dict[int, frozenset[int]]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def reference_result(docs) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    clusters = reference_clusters({value for _, value in fingerprints})
    cluster_ids = {
        clusters[value]: doc_id
        for doc_id, value in reversed(sort_rows(fingerprints))
        if doc_id is not None
    }
    return sort_rows(
        (doc_id, value, cluster_ids.get(clusters[value]))
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(0, 8), (1, 8192), (3, 8192), (3, 100), (6, 8192)]
)
def test_edges_produce_same_clusters_as_brute_force(spark, radius, max_bucket):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(100)] + [
        rng.getrandbits(20) for _ in range(500)
    ]
    for _ in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
        )
        fingerprints.append((rng.choice(fingerprints) + 2**63 ^ flip_mask) - 2**63)
    edges = rows(
        find_near_duplicate_edges(
            create_df(spark, zip(fingerprints), "fingerprint long"), radius, max_bucket
        )
    )
    assert find_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, radius
    )


def test_dense_cluster_produces_few_edges_per_fingerprint(spark):
    assert find_near_duplicate_edges(spark.range(4096)).count() < 4 * 4096


def test_edge_case_clusters_match_reference(spark, join_strategy):
    long_text = generate_text(40_000, 1)
    docs = with_edge_case_rows(
        [
            long_text,
            long_text + " end",
            "One two",
            "one\x0bTWO",
            "É b c",
            "é b c",
            "a\xa0b c d",
        ]
    )
    docs.append((None, "all alone"))
    actual = [
        (doc_id, value % 2**64, cluster_id)
        for doc_id, value, cluster_id in rows(
            cluster_by_simhash(create_docs_df(spark, docs))
        )
    ]
    assert sort_rows(actual) == reference_result(docs)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark, join_strategy):
    docs = [
        (5, "a b"),
        (3, "A b"),
        (3, "A b"),
        (3, "other"),
        (None, "a b"),
        (None, "alone"),
        (9, None),
        (8, ""),
    ]
    expected = [(None, "alone"), (3, "A b"), (3, "other"), (8, "")]
    assert rows(drop_near_duplicates(create_docs_df(spark, docs))) == [
        (*doc, *["theirs"] * len(CONFLICTING_COLUMNS)) for doc in expected
    ]


def test_corpus_clusters_match_reference(spark, data_dir):
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in reference_result(read_documents(data_dir))
    ]
    assert rows(plans.near_duplicate_classes(spark, data_dir)) == expected
