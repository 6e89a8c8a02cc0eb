"""Queries for customer value, order frequency, retention and loyalty."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import (
    campaigns,
    customers,
    households,
    loyalty,
    retention,
    rfm,
    segments,
    sketches,
)
from tillbook.queries.inputs import (
    AS_OF,
    load_order_lines,
    load_orders_and_scores,
    load_orders,
    load_customer_snapshot,
)
from tillbook.sources.folder import FolderSource


def customer_ltv_history(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's running lifetime value and trailing 90-day spend at every order.

    One row per order. Same-day orders are sorted by id and have the same trailing spend. A customer's last
    ``ltv_after_order`` equals their lifetime value in the snapshot. Guests are excluded.
    """
    return customers.compute_ltv_history(load_orders(spark, folder), as_of)


def ltv_deciles(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return revenue by customer lifetime value decile.

    One row per decile. Shows how concentrated revenue is among the highest-value customers (decile 1). Guests are
    excluded.
    """
    return customers.ltv_deciles(load_customer_snapshot(spark, folder, as_of)).drop(
        "as_of_date"
    )


def rfm_cell_profile(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return size, value and loyalty metrics for each RFM cell.

    One row per combination of scores. Cells are more granular than the four segments, which helps with sizing a
    campaign audience before selecting it.
    """
    return segments.profile_rfm_cells(
        rfm.with_rfm(load_customer_snapshot(spark, folder, as_of))
    )


def churn_indicators(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's recency relative to their usual order interval, and their change in spend.

    One row per customer. Unlike segments, this distinguishes a weekly customer inactive for a month from an infrequent
    one. ``overdue`` means recency exceeds twice the mean interval, and is null for customers with only one order date.
    """
    return customers.compute_churn_indicators(load_orders(spark, folder), as_of)


def cohort_retention_ltv(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return retention and cumulative value per customer for each monthly acquisition cohort.

    One row per cohort and month since first order. Shows whether newer cohorts retain as well as earlier ones, and
    when a cohort pays back its acquisition cost. Months in which a cohort has no orders are omitted.
    """
    return retention.compute_cohort_retention(load_orders(spark, folder), as_of)


def customer_lifecycle_monthly(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly counts of new, retained, reactivated and lapsed customers.

    One row per month. A customer lapses in the first calendar month without an order, and is reactivated by the
    next order. Retained and lapsed counts sum to the previous month's active customers.
    """
    return retention.compute_monthly_lifecycle(load_order_lines(spark, folder), as_of)


def revenue_bridge_monthly(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down each month's revenue change by new, returning, expanding, contracting and churned customers.

    One row per month. ``previous_revenue`` and the six ``from_*`` columns sum to ``revenue``. Guests cannot be
    tracked across months and are reported in a separate column.
    """
    return retention.compute_revenue_bridge(load_orders(spark, folder), as_of)


def second_order_survival(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return survival curves for time to second order, for customers with and without a first-day discount.

    One row per discount flag and duration. ``survival`` is the estimated share yet to reorder after that many days.
    Recent customers are right-censored at the end of their observation period rather than treated as churned.
    """
    return retention.second_order_survival(load_orders(spark, folder), as_of)


def loyalty_comparison(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare loyalty members with non-members.

    One row per loyalty flag. A member is anyone with a loyalty order. Engaged customers are more likely to enrol, so
    selection bias overstates the scheme's effect; see ``loyalty_before_after`` for a within-customer comparison.
    """
    return loyalty.compare_members_to_non_members(
        load_customer_snapshot(spark, folder, as_of)
    )


def loyalty_before_after(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare orders and spend in the 90 days before and after existing customers enrolled in the loyalty scheme.

    One row per enrolment month. The enrolment date is that of the first loyalty order and is excluded from both
    windows. Customers who enrolled with their first order, or too recently, are excluded.
    """
    return loyalty.compare_pre_post_enrolment(load_orders(spark, folder), as_of)


def active_customers_approx(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate active customers over the trailing 30, 60 and 90 days for every calendar day.

    One row per day. The estimates have a standard error of under 1%, while ``orders_on_day`` is exact. Guests are
    excluded from both.
    """
    return sketches.estimate_active_customers(
        load_order_lines(spark, folder), FolderSource(spark, folder).calendar, as_of
    )


def linked_account_ltv(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return lifetime value per household of accounts that share loyalty cards.

    One row per account. Accounts are linked transitively through shared cards. An account with more than 20 cards
    is treated as a POS terminal and is not linked. The household id is its smallest account id.
    """
    return households.compute_household_value(
        FolderSource(spark, folder).items, load_customer_snapshot(spark, folder, as_of)
    )


def win_back_list(
    spark: SparkSession, folder: str, as_of: date = AS_OF, min_orders: int = 2
) -> DataFrame:
    """Return all repeat customers at risk of churning, with their home restaurant and favourite item.

    One row per listed customer. Used for campaign targeting: ``ltv`` indicates the value of winning a customer back,
    and ``discount_share`` whether a voucher is likely to be needed.
    """
    orders_df, scored_df = load_orders_and_scores(
        spark, folder, as_of, "order_id", "has_discount"
    )
    return campaigns.build_win_back_list(
        FolderSource(spark, folder).items, orders_df, scored_df, as_of, min_orders
    )
