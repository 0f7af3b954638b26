"""Exact set membership from a cascade of Bloom filters (Larisch et al., 2017), using built-in Spark functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.sources.scratch import materialize

# The size of the bitmaps that Spark's bitmap_construct_agg builds.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES
# Ten hashes give a false positive rate of about 0.1%, which keeps the number of levels, and thus Spark jobs, low.
_MIN_HASHES = 10


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter. Its hashes are seeded by depth, so false positives are independent across levels."""

    depth: int
    hashes: int
    bitmap: bytes

    def passes(self, key: Column) -> Column:
        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, self.depth, hash_index, 8 * len(self.bitmap))
            byte = F.substring(
                F.lit(self.bitmap), F.shiftright(bit, 3).cast("int") + 1, 1
            )
            return (
                F.bit_get(
                    F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
                )
                == 1
            )

        return F.forall(F.lit(list(range(self.hashes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Level 0 holds the member keys and each later level holds the previous level's false
    positives, until there are none. The first level that rejects a key therefore determines its membership.
    """

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for members and keys in the universe, and false for null."""
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 64 << 20
) -> BloomCascade:
    """Build a cascade that distinguishes ``members_df`` from the rest of ``universe_df``.

    Both inputs have a ``key`` column and may contain duplicates. The universe is only scanned: just the keys that
    pass level 0 are shuffled, after a partial aggregate. The cascade's size is linear in the number of members and
    logarithmic in the universe size. Raises ValueError if it would exceed ``max_bytes``.
    """
    member_keys_df = members_df.select("key").dropna().distinct()
    num_keys = member_keys_df.count()
    if num_keys == 0:
        return BloomCascade(())
    universe_df = universe_df.select("key").dropna()
    levels = [_build_level(member_keys_df, num_keys, universe_df.count(), 0, max_bytes)]
    candidates_df = universe_df.filter(levels[0].passes(F.col("key"))).withColumn(
        "inserted", F.lit(False)
    )
    keys_df = candidates_df.union(member_keys_df.withColumn("inserted", F.lit(True)))
    keys_df = keys_df.groupBy("key").agg(F.bool_or("inserted").alias("inserted"))
    while True:
        keys_df = materialize(keys_df.withColumn("inserted", ~F.col("inserted")))
        num_keys, total = keys_df.agg(F.count_if("inserted"), F.count("*")).first()
        if num_keys == 0:
            return BloomCascade(tuple(levels))
        remaining_bytes = max_bytes - sum(len(level.bitmap) for level in levels)
        levels.append(
            _build_level(
                keys_df.filter("inserted"),
                num_keys,
                total - num_keys,
                len(levels),
                remaining_bytes,
            )
        )
        keys_df = keys_df.filter(F.col("inserted") | levels[-1].passes(F.col("key")))


def _build_level(
    keys_df: DataFrame,
    num_keys: int,
    num_negatives: int,
    depth: int,
    remaining_bytes: int,
) -> BloomLevel:
    """Build a Bloom filter sized for at most about ``num_keys`` false positives among ``num_negatives`` other keys."""
    num_hashes = max(_MIN_HASHES, math.ceil(math.log2(1 + num_negatives / num_keys)))
    num_pages = math.ceil(num_keys * num_hashes / math.log(2) / _PAGE_BITS)
    if num_pages * _PAGE_BYTES > remaining_bytes:
        raise ValueError(
            "The list is too long for a cascade of max_bytes; raise that limit or split the list."
        )
    exploded_df = keys_df.select(
        "key", F.explode(F.lit(list(range(num_hashes)))).alias("number")
    )
    bits_df = exploded_df.select(
        _bit_index(F.col("key"), depth, F.col("number"), num_pages * _PAGE_BITS).alias(
            "bit"
        )
    )
    bitmaps_df = bits_df.groupBy(F.expr(f"bit div {_PAGE_BITS}")).agg(
        F.bitmap_construct_agg(F.col("bit") % _PAGE_BITS)
    )
    bitmap_by_page = dict(bitmaps_df.collect())
    return BloomLevel(
        depth,
        num_hashes,
        b"".join(
            bitmap_by_page.get(page, bytes(_PAGE_BYTES)) for page in range(num_pages)
        ),
    )


def _bit_index(key: Column, depth: int, hash_index: Column, num_bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(depth), hash_index, key), F.lit(num_bits))
