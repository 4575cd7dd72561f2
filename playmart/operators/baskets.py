"""Exact item co-occurrence counts for baskets of any size.

Combinations are enumerated only for *narrow* baskets, which have a bounded number of items. A
*wide* basket, such as a session that played the whole catalog, is stored as one row per item. Its
items are compared in a tiled join using a 64-bit signature of their wide baskets, and only pairs
that can still qualify are emitted and counted. When many distinct wide baskets overlap, the number
of comparisons is quadratic in their items, but the number of rows is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, lit, sort_array

from playmart.operators.grouping import count_by, set_fingerprint
from playmart.operators.joins import null_safe_join, tiled_join
from playmart.operators.ordering import top_per_group, with_global_row_index
from playmart.operators.rows import filter_non_null
from playmart.storage.scratch import materialize, materialize_with_metrics

MAX_NARROW_BASKET_ITEMS = 128

# Each mask defines a sort order by selecting the signature bits used as the leading sort key.
_SIGNATURE_MASKS = (0, 0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F)

_PAIR_EXPRESSIONS = (
    "posexplode(items) AS (i, a)",
    "posexplode(slice(items, i + 2, size(items))) AS (j, b)",
)


class Baskets:
    """Baskets built from distinct ``(basket, item)`` rows."""

    def __init__(
        self, basket_items: DataFrame, narrow_items: int = MAX_NARROW_BASKET_ITEMS
    ):
        wide_baskets = count_by(basket_items, ["basket"], "size").filter(
            f"size > {narrow_items}"
        )
        grouped = (
            null_safe_join(basket_items, wide_baskets, ["basket"], "left")
            .groupBy("basket", expr("if(size IS NULL, NULL, item) AS lone_item"))
            .agg(sort_array(collect_list("item")).alias("items"))
        )
        self._rows, metrics = materialize_with_metrics(
            grouped, "baskets", wide=count("lone_item")
        )
        self._has_wide = metrics["wide"] > 0
        self._narrow = self._rows.filter("lone_item IS NULL").select("items")
        self._wide = filter_non_null(self._rows, "lone_item").selectExpr(
            "basket", "lone_item AS item"
        )

    def supports(self) -> DataFrame:
        """Return each ``item`` with its ``support``, the number of baskets containing it."""
        return count_by(
            self._rows.selectExpr("explode(items) AS item"), ["item"], "support"
        )

    def pairs(self, min_support: int, best: int | None = None) -> DataFrame:
        """Return pairs ``a < b`` whose co-occurrence count ``shared`` is at least ``min_support``.

        If ``best`` is set, a pair may be pruned when it is provably outside the top ``best``
        neighbours of both items by Jaccard similarity, with ties going to the smaller item.
        """
        counts = count_by(self._narrow_pairs(), ["a", "b"], "shared")
        if self._has_wide:
            counts = self._add_wide(
                counts, self.wide_candidates(min_support, best), min_support
            )
        return counts.filter(f"shared >= {min_support}")

    def triples(self, pairs: DataFrame, min_support: int) -> DataFrame:
        """Return triples ``a < b < c`` whose count ``shared`` is at least ``min_support``.

        A triple is counted only if all three of its pairs appear in ``pairs``.
        """
        ab, bc, ac = (
            pairs.select("a", "b").toDF(*names) for names in ("ab", "bc", "ac")
        )
        occurrences = null_safe_join(
            self._narrow_pairs(), ab, ab.columns, "left_semi"
        ).selectExpr("a", "b", "explode(slice(items, i + j + 3, size(items))) AS c")
        for edges in (bc, ac):
            occurrences = null_safe_join(occurrences, edges, edges.columns, "left_semi")
        counts = count_by(occurrences, ["a", "b", "c"], "shared")
        if self._has_wide:
            triangles = null_safe_join(
                tiled_join(ab, bc, ["b"]), ac, ac.columns, "left_semi"
            )
            counts = self._add_wide(
                counts, triangles.select("a", "b", "c"), min_support
            )
        return counts.filter(f"shared >= {min_support}")

    def wide_candidates(self, min_support: int, best: int | None = None) -> DataFrame:
        """Return pairs ``a < b`` that could qualify on wide baskets alone, including duplicates.

        The Hamming distance between two signatures is at most the number of wide baskets containing
        exactly one of the two items, which gives an upper bound on their overlap (Sandes, Teodoro
        and Melo, "Bitmap Filter", 2020).
        """
        items = self._wide_items(min_support)
        query_items = items.withColumn("floor", lit(0.0))
        candidate_items = items
        if best is not None:
            lower_bounds = self._similarity_floors(items, min_support, best)
            query_items = items.join(lower_bounds, "item", "left").fillna(0, "floor")
            # Items in the same wide baskets overlap equally with any other item, so those with the
            # lowest support are the most similar. Keep one extra to allow for the self-match.
            candidate_items = top_per_group(
                items, ["profile"], ["support", "item"], best + 1
            )
        left = null_safe_join(self._wide, query_items, ["item"]).selectExpr(
            "basket", "item AS x", "struct(baskets, support, signature, floor) AS one"
        )
        right = null_safe_join(self._wide, candidate_items, ["item"]).selectExpr(
            "basket", "item AS y", "struct(baskets, support, signature) AS other"
        )
        joined = tiled_join(
            *(materialize(side, "wide-baskets") for side in (left, right)), ["basket"]
        )
        max_overlap = _overlap_upper_bound("one", "other")
        max_similarity = max_overlap / (
            expr("one.support + other.support") - max_overlap
        )
        return (
            joined.filter(
                (max_overlap >= min_support) & (max_similarity >= col("one.floor"))
            )
            .filter("x < y" if best is None else "x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        )

    def _narrow_pairs(self) -> DataFrame:
        return self._narrow.selectExpr("*", _PAIR_EXPRESSIONS[0]).selectExpr(
            "*", _PAIR_EXPRESSIONS[1]
        )

    def _wide_items(self, min_support: int) -> DataFrame:
        """Return items in at least ``min_support`` wide baskets, with their basket ``signature``."""
        indexed_baskets = with_global_row_index(
            self._wide.select("basket").distinct(), ["basket"], "number"
        )
        items = (
            null_safe_join(self._wide, indexed_baskets, ["basket"])
            .groupBy("item")
            .agg(
                count("*").alias("baskets"),
                expr("bit_xor(shiftleft(1L, int(number % 64))) AS signature"),
                set_fingerprint("basket").alias("profile"),
            )
            .filter(f"baskets >= {min_support}")
        )
        return materialize(items.join(self.supports(), "item"), "wide-items")

    def _similarity_floors(
        self, items: DataFrame, min_support: int, best: int
    ) -> DataFrame:
        """Compute ``floor``, a lower bound on each item's top ``best`` Jaccard similarities.

        The bound comes from comparing the item with its neighbours in several signature orderings.
        """
        masks = expr(
            f"explode(array({', '.join(f'{mask}L' for mask in _SIGNATURE_MASKS)}))"
        )
        sort_keys = ["mask", expr("signature & mask"), "signature", "support", "item"]
        indexed = with_global_row_index(
            items.withColumn("mask", masks), sort_keys, "place"
        )
        next_positions_expr = f"explode(sequence(place + 1, place + {best})) AS at"
        probes = indexed.selectExpr("item AS x", next_positions_expr)
        candidates = probes.join(
            indexed.selectExpr("item AS y", "place AS at"), "at"
        ).filter("x != y")
        candidates = candidates.selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        counts = self._add_wide(
            candidates.limit(0).withColumn("shared", lit(0)), candidates, min_support
        )
        for name in "ab":
            supports = items.selectExpr(f"item AS {name}", f"support AS of_{name}")
            counts = null_safe_join(counts, supports, [name])
        similarities = counts.filter(f"shared >= {min_support}").selectExpr(
            "explode(array(a, b)) AS item", "shared / (of_a + of_b - shared) AS floor"
        )
        ranked = top_per_group(similarities, ["item"], [desc("floor")], best)
        return ranked.filter(f"position = {best}").select("item", "floor")

    def _add_wide(
        self, counts: DataFrame, extra_itemsets: DataFrame, min_support: int
    ) -> DataFrame:
        """Add wide-basket co-occurrences for the itemsets in ``counts`` and ``extra_itemsets``."""
        item_cols = extra_itemsets.columns
        zero_counts = extra_itemsets.withColumn("shared", lit(0))
        candidates = materialize(
            _sum_cooccurrence_counts(counts, zero_counts), "combinations"
        )
        degrees = count_by(self._wide, ["item"], "degree")
        # For each itemset, probe only the wide baskets of the item that appears in the fewest.
        probes = candidates
        for name in item_cols:
            probes = null_safe_join(
                probes, degrees.toDF(name, f"degree_{name}"), [name]
            )
        degree_structs = ", ".join(
            f"struct(degree_{name} AS degree, {name} AS item)" for name in item_cols
        )
        probes = (
            probes.withColumn("rarest", expr(f"least({degree_structs})"))
            .filter(f"shared + rarest.degree >= {min_support}")
            .select(*item_cols, "rarest.item")
        )
        occurrences = null_safe_join(probes, self._wide, ["item"])
        for name in item_cols:
            occurrences = null_safe_join(
                occurrences,
                self._wide.toDF("basket", name),
                ["basket", name],
                "left_semi",
            )
        return _sum_cooccurrence_counts(
            candidates, occurrences.select(*item_cols, lit(1).alias("shared"))
        )


def _overlap_upper_bound(left: str, right: str) -> Column:
    hamming_distance = f"bit_count({left}.signature ^ {right}.signature)"
    signature_bound = f"({left}.baskets + {right}.baskets - {hamming_distance}) DIV 2"
    return expr(f"least({left}.baskets, {right}.baskets, {signature_bound})")


def _sum_cooccurrence_counts(counts: DataFrame, extra_counts: DataFrame) -> DataFrame:
    item_cols = counts.drop("shared").columns
    return (
        counts.unionByName(extra_counts)
        .groupBy(*item_cols)
        .agg(F.sum("shared").alias("shared"))
    )
