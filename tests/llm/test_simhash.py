"""Tests comparing SimHash fingerprints, near-duplicate pairs and groups with brute-force implementations."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from runwatch.llm import queries
from runwatch.llm.components import connected_components
from runwatch.llm.simhash import (
    SimHash,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hash_bits = [
        f"{xxh64_intdigest(' '.join(words[i : i + 3]).encode(), 42):064b}"
        for i in shingle_starts
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_fingerprints_match_reference_on_edge_cases():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "One Two",
        "a b c d",
        "ÄB\x1cc\x85d e\x0bf g",
        "a a a a b",
    ]:
        assert SimHash().fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_groups_match_all_pairs_comparison(spark, data_root):
    folder = str(data_root / "odd")
    docs = queries.read_table(spark, folder, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, folder).collect())) == expected
    )


@pytest.mark.parametrize(
    "method",
    [SimHash(), SimHash(max_bucket=24), SimHash(3, 3, 4, 200), SimHash(3, 0, 1)],
)
def test_finds_all_pairs_in_skewed_buckets(spark, method):
    rng, fingerprints = Random(5), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(250):
            flip_mask = sum(
                1 << bit for bit in rng.sample([*range(20), 62, 63], rng.randrange(4))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    expected = {
        (high, low)
        for high, low in pairs
        if ((high ^ low) % 2**64).bit_count() <= method.max_distance
    }
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame(sorted(fingerprints), "long").toDF("fingerprint"), method
    )
    assert set(map(tuple, pairs_df.distinct().collect())) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(8)
    chain = rng.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1500))]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)]
    components_df = connected_components(
        spark.createDataFrame(
            [(max(edge), min(edge)) for edge in edges], ["high", "low"]
        )
    )
    assert dict(components_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(3000)
    rows = [
        (None, text),
        (7, text + " more"),
        *[(5, text.upper())] * 2,
        (3, None),
        (4, ""),
        (None, "alone"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS doc", "2 AS fingerprint"
    )
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [
        (3, None, 1, 2),
        (5, text.upper(), 1, 2),
        (None, "alone", 1, 2),
    ]
    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups), key=str) == [
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (7, 5),
        (None, 5),
        (None, None),
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
