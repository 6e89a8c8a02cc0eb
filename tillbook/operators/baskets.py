"""Frequent itemset mining for menu items that are ordered together.

Itemsets are counted level by level (Agrawal and Srikant, "Fast algorithms for mining association rules", 1994).
A basket is stored as prefix groups (``family``): a frequent prefix, and the later items in the basket that each extend
it to another frequent itemset. Candidates of the next size come only from item pairs within a group, so a catering
order of a hundred items never expands into millions of subsets. Spark's FP-growth has no itemset size limit, and would
try to enumerate every subset of such an order once it is repeated.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_menu_name
from tillbook.operators.cleaning import has_line_key
from tillbook.operators.skew import KeySpread, skew_aware_join
from tillbook.operators.sparse import split_by_keys
from tillbook.sources.scratch import Workspace, materialize


def find_frequent_itemsets(
    items: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 2000),
    max_size: int = 4,
) -> DataFrame:
    """Return all itemsets of size 2 to ``max_size`` that meet both thresholds, with their support and lift.

    A basket is the distinct named items of an order. Support is the fraction of baskets that contain the itemset,
    and lift is the ratio of that support to the support expected if the items were independent.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, got {max_size}")
    order_items = items.filter(has_line_key()).select(
        "order_id", normalize_menu_name("item_name").alias("item")
    )
    with Workspace() as workspace:
        basket_items = workspace.store(
            order_items.distinct().filter(F.col("item").isNotNull())
        )
        basket_count = basket_items.select("order_id").distinct().count()
        is_frequent = F.col("rows") >= max(
            min_baskets, math.ceil(basket_count * min_support)
        )
        item_counts = basket_items.groupBy("item").agg(F.count("*").alias("rows"))
        singletons = materialize(
            item_counts.filter(is_frequent).withColumn(
                "code_1", F.monotonically_increasing_id()
            )
        )
        occurrences = KeySpread.of_counts(singletons, basket_count, "item").join(
            basket_items, singletons
        )
        occurrences, itemsets_by_size = (
            occurrences.selectExpr("order_id AS family", "1 AS copies", "code_1"),
            [],
        )

        for size in range(2, max_size + 1):
            code_cols = [f"code_{i}" for i in range(1, size + 1)]
            candidates = _generate_candidate_itemsets(
                workspace.store(_group_itemsets_by_prefix(occurrences, code_cols[:-1])),
                *code_cols[-2:],
            )
            frequent = materialize(
                candidates.groupBy(code_cols)
                .agg(F.sum("copies").alias("rows"))
                .filter(is_frequent)
            )
            itemsets_by_size.append(
                frequent.select(
                    F.array(code_cols).alias("codes"), F.col("rows").alias("baskets")
                )
            )
            prefiltered, _ = split_by_keys(candidates, frequent, code_cols)
            occurrences = KeySpread.of_counts(frequent, basket_count, *code_cols).join(
                prefiltered, frequent, "semi"
            )

    members = reduce(DataFrame.union, itemsets_by_size).withColumn(
        "code_1", F.explode("codes")
    )
    support = F.col("baskets") / basket_count
    return (
        skew_aware_join(members, singletons, ["code_1"])
        .groupBy("codes", "baskets")
        .agg(
            F.collect_list("item").alias("items"),
            F.product(F.col("rows") / basket_count).alias("by_chance"),
        )
        .select(
            F.array_join(F.sort_array("items"), " | ").alias("item_set"),
            F.size("items").alias("set_size"),
            "baskets",
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )


def _group_itemsets_by_prefix(
    occurrences: DataFrame, code_cols: list[str]
) -> DataFrame:
    """Group each basket's frequent itemsets by all but the last item. Merge identical groups, summing ``copies``.

    Group size is bounded by the number of frequent items, at most the mean basket size divided by ``min_support``.
    """
    *prefix_cols, suffix_col = code_cols
    return (
        occurrences.groupBy("family", "copies", *prefix_cols)
        .agg(F.sort_array(F.collect_list(suffix_col)).alias("endings"))
        .filter(F.size("endings") >= 2)
        .groupBy(*prefix_cols, "endings")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("family", F.monotonically_increasing_id())
    )


def _generate_candidate_itemsets(
    prefix_groups: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    remaining_suffixes = F.slice("endings", F.col("place") + 2, F.size("endings"))
    exploded = prefix_groups.select(
        "*", F.posexplode("endings").alias("place", first_col)
    )
    return exploded.withColumn(second_col, F.explode(remaining_suffixes)).drop(
        "endings", "place"
    )
