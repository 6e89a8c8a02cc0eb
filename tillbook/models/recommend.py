"""Recommendations of menu items that a customer has not purchased yet.

An item's score is its popularity (share of all purchases) plus a customer-specific preference term. As in
correspondence analysis, preferences are the customer's residuals from those shares, projected onto a few latent
factors common to many customers. The factors are fitted by reciprocal averaging: each customer's embedding is the
mean of their items' embeddings, and vice versa.

All items are included, regardless of menu size. Embeddings stay distributed, and only a small factor-by-factor matrix
is collected to the driver. The UDFs are nested so that executors do not need this package installed.
"""

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_menu_name
from tillbook.models.linear import sum_vectors
from tillbook.operators.cleaning import has_line_key
from tillbook.operators.customers import get_customer_orders
from tillbook.operators.orders import aggregate_order_lines
from tillbook.operators.skew import KeySpread, skew_aware_join
from tillbook.sources.scratch import Workspace, materialize

DIRECTIONS, PASSES = 24, 5
# A latent factor is treated as signal if it explains this multiple of the average variance per dimension.
TASTE_WEIGHT = 3
# Pseudo-count of average purchases added to each customer to avoid overfitting to a first order.
PRIOR_PURCHASES = 10
# Approximate number of customers and items that a task scores at a time.
BLOCK_CUSTOMERS, BLOCK_ITEMS = 2_000, 4_000


def build_interactions(items: DataFrame, cutoff: date, through: date) -> DataFrame:
    """Return one row per identified customer and item, flagging purchases ``before`` and ``after`` the cutoff.

    ``before`` includes the cutoff date. The customer and date come from the order, not the individual line.
    """
    order_items = items.filter(has_line_key()).select(
        "order_id", normalize_menu_name("item_name").alias("item")
    )
    orders = get_customer_orders(aggregate_order_lines(items), through).select(
        "order_id", "user_id", "order_date"
    )
    is_before = F.col("order_date") <= cutoff
    return (
        skew_aware_join(order_items, orders.hint("merge"), ["order_id"])
        .groupBy("user_id", "item")
        .agg(F.bool_or(is_before).alias("before"), F.bool_or(~is_before).alias("after"))
        .filter(F.col("item").isNotNull())
    )


def backtest(items: DataFrame, cutoff: date, as_of: date, length: int = 5) -> DataFrame:
    """Generate recommendations as of ``cutoff`` and flag each as a ``hit`` if it was then purchased by ``as_of``."""
    interactions = materialize(build_interactions(items, cutoff, as_of))
    holdout = interactions.filter("after").select(
        "user_id", "item", F.lit(True).alias("hit")
    )
    return (
        suggestions(interactions.filter("before").select("user_id", "item"), length)
        .join(holdout, ["user_id", "item"], "left")
        .select(
            "user_id",
            "item_rank",
            "item",
            "score",
            F.col("hit").isNotNull().alias("hit"),
        )
    )


def suggestions(purchases: DataFrame, length: int = 5) -> DataFrame:
    """Return up to ``length`` top unpurchased items per customer. ``purchases`` must be distinct and materialized."""
    customers, items, factor_weights = _fit_latent_factors(purchases)

    def score_block(user_block: pa.Table, item_block: pa.Table) -> pa.Table:
        # Sort items by name first so that the stable sort on score breaks ties by name.
        item_block, purchased = (
            item_block.sort_by("item"),
            user_block["tried"].combine_chunks(),
        )
        user_factors, item_factors = (
            np.array(block["place"].to_pylist()).reshape(-1, DIRECTIONS)
            for block in (user_block, item_block)
        )
        scores = np.round(
            item_block["share"].to_numpy()
            * (1 + user_factors * factor_weights @ item_factors.T),
            9,
        )
        item_idx = (
            pc.index_in(purchased.flatten(), item_block["item"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        scores[
            purchased.value_parent_indices().to_numpy()[item_idx >= 0],
            item_idx[item_idx >= 0],
        ] = -np.inf
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :length]
        row, pos = np.nonzero(np.isfinite(np.take_along_axis(scores, top_k, axis=1)))
        columns = [
            user_block["user_id"].take(row),
            item_block["item"].take(top_k[row, pos]),
            scores[row, top_k[row, pos]],
        ]
        return pa.table(columns, ["user_id", "item", "score"])

    block_counts = {
        "user_id": customers.count() / BLOCK_CUSTOMERS,
        "item": items.count() / BLOCK_ITEMS,
    }

    def group_by_block(df: DataFrame, hash_key: str, other_key: str) -> GroupedData:
        num_blocks, num_replicas = (
            max(1, math.ceil(block_counts[key])) for key in (hash_key, other_key)
        )
        bucketed = df.withColumn(
            f"{hash_key}_block", F.pmod(F.hash(hash_key), F.lit(num_blocks))
        )
        replicated = bucketed.withColumn(
            f"{other_key}_block",
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))),
        )
        return replicated.groupBy("user_id_block", "item_block")

    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "item")
    )
    return (
        group_by_block(customers, "user_id", "item")
        .cogroup(group_by_block(items, "item", "user_id"))
        .applyInArrow(score_block, "user_id string, item string, score double")
        .select("user_id", rank.alias("item_rank"), "item", "score")
        .filter(F.col("item_rank") <= length)
    )


def _fit_latent_factors(
    purchases: DataFrame,
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Return materialized customer and item embeddings (``place``) and the weight of each latent factor."""
    item_spread = KeySpread.measure(purchases, "item")
    customer_spread = KeySpread.measure(purchases, "user_id")
    share = F.count("*") / item_spread.rows

    def embed_customers(items: DataFrame, *extra_aggs: Column) -> DataFrame:
        embedding = _sum_embeddings(f"count(*) + {PRIOR_PURCHASES}")
        return (
            item_spread.join(purchases, items)
            .groupBy("user_id")
            .agg(embedding, *extra_aggs)
        )

    init_embedding = F.expr(
        f"transform(sequence(1, {DIRECTIONS}), nth -> xxhash64(item, nth) / 1e19)"
    ).alias("place")
    items = purchases.groupBy("item").agg(share.alias("share"), init_embedding)
    with Workspace() as workspace:
        items, variances = _whiten_embeddings(workspace.store(items))
        for _ in range(PASSES):
            purchases_by_item = customer_spread.join(
                purchases, embed_customers(items)
            ).groupBy("item")
            items = purchases_by_item.agg(
                share.alias("share"), _sum_embeddings(f"count(*) / {item_spread.rows}")
            )
            items, variances = _whiten_embeddings(workspace.store(items))
        items = materialize(items)

    variance = (F.sum(1 / F.col("share")) - F.count("*") ** 2) / (
        F.count("*") + PRIOR_PURCHASES
    )
    customers = materialize(
        embed_customers(
            items, F.collect_list("item").alias("tried"), variance.alias("variance")
        )
    )
    total_variance, customer_count = customers.agg(
        F.zeroifnull(F.sum("variance")), F.count("*")
    ).first()
    avg_variance = max(total_variance, 1e-6) / max(
        1, min(customer_count, items.count())
    )
    # Use a smooth threshold so that noise cannot give factors of nearly equal variance very different weights.
    odds = (variances / (TASTE_WEIGHT * avg_variance)) ** 4
    return customers, items, odds / (1 + odds)


def _sum_embeddings(divisor: str) -> Column:
    return F.expr(
        f"array({', '.join(f'sum(place[{i}]) / ({divisor})' for i in range(DIRECTIONS))}) AS place"
    )


def _whiten_embeddings(items: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Centre, decorrelate and scale materialized embeddings, weighted by share. Also return each axis's scale."""

    def get_embeddings(batch: pa.RecordBatch) -> np.ndarray:
        return batch["place"].flatten().to_numpy().reshape(-1, DIRECTIONS)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weighted = get_embeddings(batch).T * batch["share"].to_numpy()
            yield pa.record_batch(
                {
                    "sums": [
                        np.append(
                            weighted.sum(axis=1), weighted @ get_embeddings(batch)
                        )
                    ]
                }
            )

    sums = sum_vectors(
        items.mapInArrow(compute_moments, "sums array<double>"),
        DIRECTIONS * (DIRECTIONS + 1),
    )
    mean = sums[:DIRECTIONS]
    second_moment = sums[DIRECTIONS:].reshape(DIRECTIONS, DIRECTIONS)
    eigenvalues, eigenvectors = np.linalg.eigh(second_moment - np.outer(mean, mean))
    # A small menu makes the covariance rank-deficient; the remaining eigenvalues are rounding noise.
    scales = np.sqrt(
        np.where(eigenvalues > 1e-10 * max(second_moment.trace(), 1e-6), eigenvalues, 0)
    )
    whitening_matrix = np.divide(
        eigenvectors, scales, out=np.zeros_like(eigenvectors), where=scales > 0
    )

    def apply_whitening(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = pa.array(
                list((get_embeddings(batch) - mean) @ whitening_matrix),
                pa.list_(pa.float64()),
            )
            yield batch.select(["item", "share"]).append_column("place", embeddings)

    return (
        items.mapInArrow(
            apply_whitening, "item string, share double, place array<double>"
        ),
        scales,
    )
