"""Identity resolution: households that share loyalty cards, and duplicate accounts with variants of the same id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.cleaning import has_line_key
from tillbook.operators.components import connected_components
from tillbook.operators.rfm import CHURN_RISK
from tillbook.operators.skew import skew_aware_join
from tillbook.sources.scratch import materialize

# An account with more cards than this is treated as a shared terminal and excluded from household linking.
MAX_PERSONAL_CARDS = 20


def compute_household_value(
    items: DataFrame, snapshot: DataFrame, max_cards: int = MAX_PERSONAL_CARDS
) -> DataFrame:
    """Return the household id, size, lifetime value and last order date for each account in a materialized snapshot.

    The household id is its smallest ``user_id``. An unlinked account forms its own household.
    """
    accounts = snapshot.filter(F.col("user_id").isNotNull()).select(
        "user_id", "ltv_to_date", "last_order_date"
    )
    components = connected_components(
        build_shared_card_edges(items, accounts, max_cards)
    )
    members = materialize(
        accounts.join(
            components.withColumnRenamed("node", "user_id"), "user_id", "left"
        ).withColumn("component", F.coalesce("component", "user_id"))
    )
    totals = members.groupBy("component").agg(
        F.min("user_id").alias("household_id"),
        F.count("*").alias("household_accounts"),
        money.total("ltv_to_date").alias("household_ltv"),
        F.max("last_order_date").alias("household_last_order"),
    )
    return skew_aware_join(
        members.select("component", "user_id"), totals, ["component"]
    ).drop("component")


def build_shared_card_edges(
    items: DataFrame, accounts: DataFrame, max_cards: int = MAX_PERSONAL_CARDS
) -> DataFrame:
    """Link each holder of a shared card to its smallest holder id, keeping the edge count linear, not quadratic."""
    account_cards = (
        items.filter(
            has_line_key()
            & F.col("user_id").isNotNull()
            & (F.col("loyalty_card") != "")
        )
        .select("user_id", "loyalty_card")
        .distinct()
    )
    # max_cards + 1 rows are enough to detect a shared terminal, and Spark applies this limit per task before shuffling.
    account_window = Window.partitionBy("user_id")
    personal_cards = materialize(
        account_cards.withColumn(
            "nth", F.row_number().over(account_window.orderBy("loyalty_card"))
        )
        .filter(F.col("nth") <= max_cards + 1)
        .withColumn("cards", F.count("*").over(account_window))
        .filter(F.col("cards") <= max_cards)
        .join(accounts, "user_id", "semi")
        .select(F.col("user_id").alias("node"), "loyalty_card")
    )
    first_holders = personal_cards.groupBy("loyalty_card").agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    return skew_aware_join(
        personal_cards, first_holders.filter("holders > 1"), ["loyalty_card"]
    ).select("node", "other")


def find_duplicate_accounts(scored: DataFrame) -> DataFrame:
    """Find ids that differ only in case or surrounding spaces, returning one row per normalized id.

    ``scored`` is the output of ``rfm.with_rfm`` for one date. The curated tables match ids exactly, so they treat
    each variant as a separate customer. The primary variant has the most orders. ``false_churn_risks`` counts the
    variants flagged as churn risks when at least one other variant is not.
    """
    primary = F.min(
        F.struct((-F.col("orders_to_date")).alias("place"), "user_id", "ltv_to_date")
    )
    variant_count = F.count("*")
    at_risk_count = F.count_if(F.col("segment") == CHURN_RISK)
    ltv = money.total("ltv_to_date")
    return (
        scored.groupBy(F.lower(F.trim("user_id")).alias("account"))
        .agg(
            variant_count.alias("spellings"),
            primary["user_id"].alias("main_user_id"),
            F.sum("orders_to_date").alias("orders"),
            ltv.alias("ltv"),
            money.round_to_cents(ltv - primary["ltv_to_date"]).alias("ltv_elsewhere"),
            F.when(at_risk_count < variant_count, at_risk_count)
            .otherwise(0)
            .alias("false_churn_risks"),
        )
        .filter("spellings > 1")
    )
