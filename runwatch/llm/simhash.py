"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocks (Manku et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from runwatch.llm.batches import map_texts
from runwatch.llm.components import connected_components
from runwatch.llm.frames import SaltedGroups, document_key, unique_column_name
from runwatch.operators.keyed import lookup, union_all
from runwatch.sources.scratch import materialize

SEED = 42
_BUCKET_KEY = ("mask", "block")


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle and the maximum Hamming distance between matching fingerprints.

    ``blocks`` and ``max_bucket`` affect performance but not results. More blocks give longer keys and fewer
    collisions, at the cost of more keys per fingerprint: five blocks give ten keys of about 38 bits at distance 2.
    """

    shingle_words: int = 3
    max_distance: int = 2
    blocks: int = 5
    max_bucket: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.blocks:
            raise ValueError(
                "Shingles need a word, and there must be more blocks than differing bits."
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "A bucket must hold at least 2 ** max_distance fingerprints."
            )

    def fingerprint(self, text: str) -> int:
        """Return the bits set in over half of the shingle hashes as a signed integer, or 0 if there are no words.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words forms one shingle.
        """
        words = text.encode().lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's lowest id) per input row.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. ``component_id`` is null
    only if every id in the component is null.
    """
    fingerprint_groups = _group_by_fingerprint(docs, config, id_col, text_col)
    clustered_df = fingerprint_groups.join(
        _cluster_fingerprints(fingerprint_groups, config)
    )
    return clustered_df.select(
        F.col("doc.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all columns, for the first document of each near-duplicate group.

    Null, empty and blank texts form one group. Texts are shuffled at most once, unless their row is duplicated.
    """
    key_col = unique_column_name(docs, "doc")
    fingerprint_groups = _group_by_fingerprint(docs, config, id_col, text_col)
    members_df = fingerprint_groups.join(
        _cluster_fingerprints(fingerprint_groups, config)
    ).selectExpr(f"doc AS {key_col}", "doc = leader AS leads")
    duplicates_df = materialize(
        members_df.groupBy(key_col, "leads").count().filter("NOT leads OR count > 1")
    )
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    deduped_leaders_df = keyed_df.join(
        materialize(duplicates_df.filter("leads")), key_col, "left_semi"
    ).dropDuplicates([key_col])
    return (
        keyed_df.join(duplicates_df, key_col, "left_anti")
        .union(deduped_leaders_df)
        .drop(key_col)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return all ``(high, low)`` pairs of distinct ``fingerprint`` values within ``max_distance``. Pairs may repeat.

    A matching pair differs in at most ``max_distance`` blocks, so it shares a bucket for some combination of the
    other blocks. Buckets larger than ``max_bucket`` skip the self-join and are split again in the same way, on the
    bits where their members may still differ. This bounds the comparisons per row without missing any pairs.
    """
    pending_df, masks, pair_dfs = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = [
            F.lit(_refine_mask(mask, config)).cast("array<long>") for mask in masks
        ]
        refined_mask_map = F.map_from_arrays(
            F.lit(masks).cast("array<long>"), F.array(*refined_masks)
        )
        keyed_df = pending_df.withColumn(
            "mask", F.explode(refined_mask_map[F.col("mask")])
        )
        keyed_df = keyed_df.withColumn(
            "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if len(masks) > 1:
            keyed_df = keyed_df.distinct()
        oversized_df = materialize(
            keyed_df.groupBy(*_BUCKET_KEY)
            .count()
            .filter(F.col("count") > config.max_bucket)
            .drop("count")
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            pending_df = materialize(
                lookup(
                    keyed_df, oversized_df, _BUCKET_KEY, "left_semi", ["fingerprint"]
                )
            )
            keyed_df = lookup(
                keyed_df, oversized_df, _BUCKET_KEY, "left_anti", ["fingerprint"]
            )
        high_df, low_df = (
            keyed_df.withColumnRenamed("fingerprint", side) for side in ("high", "low")
        )
        distance = F.bit_count(F.col("high").bitwiseXOR(F.col("low")))
        matches_df = high_df.join(low_df, list(_BUCKET_KEY)).filter(
            (F.col("high") > F.col("low")) & (distance <= config.max_distance)
        )
        pair_dfs.append(matches_df.select("high", "low"))
    return union_all(pair_dfs)


def _refine_mask(mask: int, config: SimHash) -> list[int]:
    """Extend the mask with each combination of all but ``max_distance`` blocks of its unset bits, as signed integers."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    n_blocks = min(config.blocks, len(unset_bits))
    blocks = [sum(unset_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [
        mask + sum(subset)
        for subset in combinations(blocks, n_blocks - config.max_distance)
    ]


def _group_by_fingerprint(
    docs: DataFrame, config: SimHash, id_col: str, text_col: str
) -> SaltedGroups:
    """Fingerprint each document and group the document keys by fingerprint."""
    texts_df = docs.select(
        document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    fingerprinted_df = map_texts(
        texts_df,
        "text",
        lambda batch: [list(map(config.fingerprint, batch))],
        "fingerprint long",
    )
    return SaltedGroups(
        materialize(fingerprinted_df.drop("text")), "fingerprint", spread_by="doc"
    )


def _cluster_fingerprints(
    fingerprint_groups: SaltedGroups, config: SimHash
) -> DataFrame:
    """Return each fingerprint's ``first`` document and cluster ``leader``. Only distinct fingerprints are compared."""
    distinct_df = materialize(fingerprint_groups.summarise(F.min("doc").alias("first")))
    roots_df = connected_components(
        find_near_duplicate_pairs(distinct_df, config)
    ).withColumnRenamed("node", "fingerprint")
    components = SaltedGroups(
        distinct_df.drop("salts").join(roots_df, "fingerprint"),
        "root",
        spread_by="fingerprint",
    )
    leaders_df = components.join(
        components.summarise(F.min("first").alias("leader"))
    ).select("fingerprint", "leader")
    return distinct_df.join(leaders_df, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
