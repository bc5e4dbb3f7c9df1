"""Exact set similarity between groups that share members.

A member of very many groups, such as a shared guest account, would generate a quadratic number of
pairs. These heavy members are therefore excluded from all-pairs generation and stored in a bitmask
per group, which is used to complete each pair's intersection count. Groups that share only heavy
members can still be similar, but only if both are small: a group of size s with b heavy members
reaches similarity t only with groups of at most b / t + b - s members. Only those groups are added
as candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from viewloom.operators.joins import lookup_join
from viewloom.operators.ordered import with_running_total
from viewloom.operators.ranking import top_per_group, top_rows
from viewloom.session import materialise, through_files

# A member is heavy if it is in more than ``TILE_SIZE`` groups and in the top ``MAX_HEAVY_MEMBERS``
# by group count. The other (light) members are paired in tiles, so neither value affects results.
TILE_SIZE = 64
MAX_HEAVY_MEMBERS = 256

_UNBOUNDED_SIZE = 2**62
_SIMILARITY_ORDER = ["similarity DESC", "shared DESC", "second"]


class Overlaps:
    """Pairwise overlaps between the groups in ``memberships_df``.

    The input has one row per ``group`` and ``member`` and is read multiple times. Results contain
    the groups ``first`` and ``second``, their ``shared`` member count (at least ``min_shared``)
    and their Jaccard ``similarity``.
    """

    def __init__(
        self,
        memberships_df: DataFrame,
        min_shared: int,
        tile_size: int = TILE_SIZE,
        most_busy: int = MAX_HEAVY_MEMBERS,
    ):
        frequencies_df = memberships_df.groupBy("member").agg(
            F.count("*").alias("load")
        )
        frequencies_df = through_files(frequencies_df.filter(col("load") > tile_size))
        heavy_members_df = top_rows(
            frequencies_df, [desc("load"), "member"], most_busy, "bit"
        ).drop("load")
        members_df = lookup_join(
            memberships_df,
            frequencies_df.join(heavy_members_df, "member", "left"),
            "member",
            "left",
        )
        members_df = materialise(members_df)
        self._min_shared = min_shared
        self._words = range(most_busy // 64 + 1)
        mask_exprs = (
            f"bit_or(if(bit div 64 = {n}, shiftleft(1L, int(bit)), 0L))"
            for n in self._words
        )
        self._profiles = through_files(
            members_df.groupBy("group").agg(
                expr("count(*) AS size"),
                expr("count(bit) AS busy"),
                expr(f"array({', '.join(mask_exprs)}) AS mask"),
            )
        )
        eligible_groups_df = self._profiles.filter(col("busy") >= min_shared).drop(
            "mask"
        )
        self._busy = materialise(
            lookup_join(
                members_df.filter("bit IS NOT NULL"),
                eligible_groups_df,
                "group",
                "inner",
            )
        )
        self._light = _count_shared_by_tile(members_df.filter("bit IS NULL"), tile_size)

    def at_least(self, min_similarity: float) -> DataFrame:
        """Return each pair with at least ``min_similarity`` once, with ``first < second``."""
        pairs_df = self._measured(self.candidates_for(min_similarity))
        return pairs_df.filter(col("similarity") >= min_similarity).drop("either")

    def closest(self, count: int) -> DataFrame:
        """Return the ``count`` most similar groups for each ``first`` group, with their ``rank``.

        Ties are broken by shared member count, then by name.
        """
        pairs_df = self._measured(self.candidates_for_closest(count))
        return top_per_group(
            pairs_df, ["first"], _SIMILARITY_ORDER, count, "rank"
        ).drop("either")

    def candidates_for(self, min_similarity: float) -> DataFrame:
        """Generate the candidate pairs for ``at_least`` to score."""
        if self._busy.isEmpty():
            return self._light
        max_size_sql = (
            f"least(size, ceil(try_divide(busy, {min_similarity!r}D)) + busy - size)"
        )
        bounds_df = self._busy.selectExpr(
            "member", "group", f"{max_size_sql} + 1 AS size", "'' AS name"
        )
        pairs_df = self._through_busy(bounds_df.filter("size > 1"))
        ordered_pairs_df = pairs_df.selectExpr(
            "least(first, second) AS first", "greatest(first, second) AS second"
        )
        return _add_missing_pairs(self._light, ordered_pairs_df)

    def candidates_for_closest(self, count: int) -> DataFrame:
        """Generate the candidate pairs for ``closest`` to score.

        Pairs that share a light member, plus each heavy member's smallest groups, give every group
        a provisional top-k cutoff. Only groups small enough to beat that cutoff are added.
        """
        light_pairs_df = self._light.selectExpr(
            "stack(2, first, second, second, first) AS (first, second)", "light"
        )
        if self._busy.isEmpty():
            return light_pairs_df
        smallest_groups_df = top_per_group(
            self._busy, ["member"], ["size", "group"], count + 1, "place"
        )
        seed_pairs_df = lookup_join(
            self._busy.selectExpr("member", "group AS first"),
            smallest_groups_df.selectExpr("member", "group AS second"),
            "member",
            "inner",
        )
        candidates_df = materialise(
            _add_missing_pairs(light_pairs_df, seed_pairs_df.drop("member"))
        )
        cutoff_df = top_per_group(
            self._measured(candidates_df), ["first"], _SIMILARITY_ORDER, count, "rank"
        )
        cutoff_df = cutoff_df.filter(col("rank") == count).withColumnRenamed(
            "first", "group"
        )
        max_size_sql = "busy * either div shared + busy - size"
        bounds_df = lookup_join(self._busy, cutoff_df, "group", "left").selectExpr(
            "member",
            "group",
            f"coalesce({max_size_sql} + int(busy != shared), {_UNBOUNDED_SIZE}) AS size",
            "if(busy = shared, second, '') AS name",
        )
        return _add_missing_pairs(candidates_df, self._through_busy(bounds_df))

    def _through_busy(self, bounds_df: DataFrame) -> DataFrame:
        """Pair each ``group`` with its ``member``'s groups that sort before ``(size, name)``."""
        index_df = self._busy.selectExpr(
            "member", "size", "group AS name", "1 AS is_listed"
        )
        union_df = index_df.unionByName(
            bounds_df.selectExpr("*", "0 AS is_listed"), allowMissingColumns=True
        )
        order = ["size", "name", "is_listed", "group"]
        ranked_df = materialise(
            with_running_total(union_df, ["member"], order, "place", "is_listed")
        )
        probe_df = ranked_df.filter("is_listed = 0 AND place > 0").repartition("group")
        return lookup_join(
            probe_df.selectExpr(
                "member", "group AS first", "explode(sequence(1L, place)) AS place"
            ),
            ranked_df.filter("is_listed = 1").selectExpr(
                "member", "place", "name AS second"
            ),
            ["member", "place"],
            "inner",
        ).select("first", "second")

    def _measured(self, pairs_df: DataFrame) -> DataFrame:
        for side in ("first", "second"):
            profile_df = self._profiles.selectExpr(
                f"group AS {side}", f"struct(size, mask) AS of_{side}"
            )
            pairs_df = lookup_join(pairs_df, profile_df, side, "inner")
        heavy_overlap_sql = " + ".join(
            f"bit_count(of_first.mask[{n}] & of_second.mask[{n}])" for n in self._words
        )
        return pairs_df.selectExpr(
            "first",
            "second",
            f"light + {heavy_overlap_sql} AS shared",
            "of_first.size + of_second.size - shared AS either",
            "shared / either AS similarity",
        ).filter(col("shared") >= self._min_shared)


def _add_missing_pairs(
    pair_counts_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Add the candidate pairs missing from ``pair_counts_df``, with a ``light`` count of 0."""
    union_df = pair_counts_df.unionByName(
        candidates_df.filter("first != second").withColumn("light", lit(0))
    )
    return union_df.groupBy("first", "second").agg(F.max("light").alias("light"))


def _count_shared_by_tile(members_df: DataFrame, tile_size: int) -> DataFrame:
    """Count shared members per group pair as ``light``, using a blocked sparse matrix product.

    Each member's groups are bucketed into tiles of about ``tile_size``, so few members have more
    than one tile. For those that do, tile pairs are repartitioned across the cluster. No row fans
    out by more than about ``tile_size`` squared, and counts are pre-aggregated before the shuffle.
    """
    tile = pmod(xxhash64("group"), ceil(col("load") / tile_size)).alias("tile")

    def build_tiles(df: DataFrame) -> DataFrame:
        return df.groupBy("member", tile).agg(collect_list("group").alias("groups"))

    multi_tile_df = build_tiles(members_df.filter("load IS NOT NULL"))
    tile_pairs_df = (
        multi_tile_df.alias("a")
        .join(
            multi_tile_df.alias("b"), expr("a.member = b.member AND a.tile != b.tile")
        )
        .repartition("a.member", "a.tile", "b.tile")
        .selectExpr("a.groups AS firsts", "b.groups AS seconds")
    )
    return (
        build_tiles(members_df)
        .selectExpr("groups AS firsts", "groups AS seconds")
        .unionByName(tile_pairs_df)
        .selectExpr("explode(firsts) AS first", "seconds")
        .selectExpr("first", "explode(seconds) AS second")
        .filter("first < second")
        .groupBy("first", "second")
        .agg(F.count("*").alias("light"))
    )
