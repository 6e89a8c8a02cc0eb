"""Tests that models outperform simple baselines on holdout periods without data leakage."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    CALENDAR_SCHEMA,
    AS_OF_DATE,
    days_ago,
    assert_rows_equal,
    calendar,
    create_df,
    item,
    collect_as_dict,
    run_duckdb_query,
    collect_as_multiset,
)
from tillbook import schemas
from tillbook.models import clusters, forecast, recommend, uplift
from tillbook.operators.orders import filter_orders_through, aggregate_order_lines
from tillbook.plans import scoring
from tillbook.queries import predictions
from tillbook.queries.inputs import load_orders
from tillbook.sources.folder import FolderSource
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import materialize

ORDERS_SCHEMA = schemas.struct(schemas.ORDER_REVENUE, discount_amount=schemas.DOUBLE)


@pytest.fixture(scope="module")
def orders(spark, medium):
    return materialize(load_orders(spark, medium))


def order(age_days, net_revenue, user="u", restaurant="r", discount=0.0, loyal=0):
    return {
        "user_id": user,
        "restaurant_id": restaurant,
        "order_date": days_ago(age_days),
        "order_loyalty_flag": loyal,
        "has_discount": int(discount > 0),
        "discount_amount": discount,
        "net_order_revenue": float(net_revenue),
    }


def roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def mean_absolute_error(predicted, actual):
    return (predicted - actual).abs().mean()


def test_churn_model_beats_recency_baseline_and_is_calibrated(orders, lake, medium):
    backtest_df = scoring.score_churn(orders, lake, AS_OF_DATE)
    expected_sql = """
        SELECT user_id, (DATE '2025-12-13' - max(order_date) FILTER (order_date <= '2025-12-13'))::INT AS recency_days,
            (max(order_date) <= '2025-12-13')::INT AS churned
        FROM $customer_orders GROUP BY user_id HAVING recency_days IS NOT NULL
    """
    assert_rows_equal(
        backtest_df.drop("churn_probability"), run_duckdb_query(medium, expected_sql)
    )
    backtest_pdf = backtest_df.toPandas()
    assert backtest_pdf.churn_probability.between(0, 1).all()
    assert roc_auc(backtest_pdf.churn_probability, backtest_pdf.churned) > roc_auc(
        backtest_pdf.recency_days, backtest_pdf.churned
    )
    assert (
        abs(backtest_pdf.churn_probability.mean() - backtest_pdf.churned.mean()) < 0.05
    )
    expected_customers = run_duckdb_query(
        medium, "SELECT DISTINCT user_id FROM $customer_orders"
    )
    assert_rows_equal(
        lake.read(scoring.CHURN_SCORES, AS_OF_DATE).dropna().select("user_id"),
        expected_customers,
    )


def test_spend_model_beats_median_and_past_spend_baselines(orders, lake, medium):
    backtest_df = scoring.score_spend(orders, lake, AS_OF_DATE)
    expected_sql = """
        SELECT user_id,
            coalesce(sum(net) FILTER (order_date BETWEEN '2025-09-14' AND '2025-12-13'), 0)::DOUBLE AS past_spend,
            coalesce(sum(net) FILTER (order_date > '2025-12-13'), 0)::DOUBLE AS actual_spend
        FROM $customer_orders GROUP BY user_id HAVING min(order_date) <= '2025-12-13'
    """
    assert_rows_equal(
        backtest_df.drop("predicted_spend"), run_duckdb_query(medium, expected_sql)
    )
    backtest_pdf = backtest_df.toPandas().set_index("user_id")
    model_mae = mean_absolute_error(
        backtest_pdf.predicted_spend, backtest_pdf.actual_spend
    )
    rank_correlation = backtest_pdf.rank().corr().actual_spend
    assert (backtest_pdf.predicted_spend >= 0).all()
    assert model_mae < 0.8 * mean_absolute_error(
        backtest_pdf.actual_spend.median(), backtest_pdf.actual_spend
    )
    assert model_mae < mean_absolute_error(
        backtest_pdf.past_spend, backtest_pdf.actual_spend
    )
    assert rank_correlation.predicted_spend > rank_correlation.past_spend - 0.02
    expected_customers = run_duckdb_query(
        medium, "SELECT DISTINCT user_id FROM $customer_orders"
    )
    assert_rows_equal(
        lake.read(scoring.SPEND_SCORES, AS_OF_DATE).dropna().select("user_id"),
        expected_customers,
    )


@pytest.mark.parametrize(
    "job, score",
    [
        (scoring.score_churn, "churn_probability"),
        (scoring.score_spend, "predicted_spend"),
    ],
)
def test_holdout_orders_do_not_leak_into_customer_scores(orders, lake, job, score):
    with_holdout_df, without_holdout_df = (
        job(orders_df, lake, AS_OF_DATE)
        for orders_df in (orders, filter_orders_through(orders, days_ago(90)))
    )
    assert collect_as_dict(with_holdout_df, "user_id", score) == collect_as_dict(
        without_holdout_df, "user_id", score
    )


def test_churn_and_spend_models_account_for_order_frequency(spark, lake):
    rng = random.Random(4)
    rows = [
        order(100, -500, "refunded"),
        order(120, 9e7, "mistyped"),
        order(95, 10, None),
    ]
    for user_index in range(150):
        churn_age = rng.randrange(120, 330)
        rows += [
            order(age, 10, f"weekly{user_index}")
            for age in range(user_index % 7, 500, 7)
        ]
        rows += [
            order(age, 10, f"rare{user_index}")
            for age in range(user_index % 70, 500, 70)
        ]
        rows += [
            order(age, 10, f"gone{user_index}") for age in range(churn_age, 500, 7)
        ]
    orders_df = create_df(spark, rows, ORDERS_SCHEMA)

    churn_pdf, spend_pdf = (
        job(orders_df, lake, AS_OF_DATE).toPandas()
        for job in (scoring.score_churn, scoring.score_spend)
    )

    inactive_pdf = churn_pdf[churn_pdf.recency_days.between(31, 69)]
    assert len(churn_pdf) == len(spend_pdf) == 452
    assert roc_auc(inactive_pdf.churn_probability, inactive_pdf.churned) > 0.9
    model_mae = mean_absolute_error(spend_pdf.predicted_spend, spend_pdf.actual_spend)
    assert model_mae < mean_absolute_error(spend_pdf.past_spend, spend_pdf.actual_spend)
    assert model_mae < 0.5 * mean_absolute_error(
        spend_pdf.actual_spend.median(), spend_pdf.actual_spend
    )
    assert (spend_pdf.predicted_spend >= 0).all()


@pytest.mark.parametrize("left", [100, 200])
def test_churn_probability_matches_base_rate_under_class_imbalance(spark, lake, left):
    order_ages = {
        n: [age for age in range(n % 45, 600, 45) if n >= 5 or age > left]
        for n in range(600)
    }
    orders_df = create_df(
        spark,
        [order(age, 10, f"u{n}") for n in order_ages for age in order_ages[n]],
        ORDERS_SCHEMA,
    )
    backtest_pdf = scoring.score_churn(orders_df, lake, AS_OF_DATE).toPandas()
    assert backtest_pdf.churned.sum() == 5
    assert abs(backtest_pdf.churn_probability.mean() - 5 / 600) < 0.02
    recency_auc = roc_auc(backtest_pdf.recency_days, backtest_pdf.churned)
    assert (
        roc_auc(backtest_pdf.churn_probability, backtest_pdf.churned)
        > recency_auc - 0.02
    )


def test_churn_probability_increases_with_inactivity_without_training_data(spark, lake):
    short_history_df = create_df(
        spark, [order(95, 10, "recent"), order(170, 10, "absent")], ORDERS_SCHEMA
    )
    probabilities = collect_as_dict(
        scoring.score_churn(short_history_df, lake, AS_OF_DATE),
        "user_id",
        "churn_probability",
    )
    assert 0 < probabilities["recent"] < probabilities["absent"] < 1


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, orders, medium):
    calendar_df = FolderSource(spark, medium).calendar
    backtest_df = forecast.backtest(orders, calendar_df, AS_OF_DATE)
    expected_sql = """
        SELECT restaurant_id, DATE '2026-02-14' + n::INT AS forecast_date,
            coalesce(sum(net) FILTER (order_date = DATE '2026-02-14' + n::INT), 0)::DOUBLE AS actual_revenue,
            coalesce(sum(net) FILTER (order_date = DATE '2026-02-07' + n::INT % 7), 0)::DOUBLE AS naive_revenue
        FROM $orders, range(28) t(n) WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, n
        HAVING bool_or(order_date BETWEEN '2026-01-17' AND '2026-02-13')
    """
    assert_rows_equal(
        backtest_df.drop("forecast_revenue"), run_duckdb_query(medium, expected_sql)
    )
    backtest_pdf = backtest_df.toPandas()
    assert (backtest_pdf.forecast_revenue >= 0).all()
    naive_mae = mean_absolute_error(
        backtest_pdf.naive_revenue, backtest_pdf.actual_revenue
    )
    assert (
        mean_absolute_error(backtest_pdf.forecast_revenue, backtest_pdf.actual_revenue)
        < 0.9 * naive_mae
    )
    without_holdout_df = forecast.backtest(
        filter_orders_through(orders, days_ago(28)), calendar_df, AS_OF_DATE
    )
    assert_rows_equal(
        backtest_df.drop("actual_revenue"), without_holdout_df.drop("actual_revenue")
    )


def test_forecast_handles_weekly_seasonality_holidays_outliers_and_closures(spark):
    holiday_ages = (-10, 354)
    rows = [order(3, 1_000_000)] + [
        order(age, 10, restaurant="closed") for age in range(20, 100) for _ in range(5)
    ]
    for age in range(400):
        rows += (
            [order(age, 10)]
            * 100
            * (2 if days_ago(age).weekday() == 5 else 1)
            * (3 if age in holiday_ages else 1)
        )
    daily_revenue_df = materialize(
        forecast.aggregate_daily_revenue(
            create_df(spark, rows, ORDERS_SCHEMA), days_ago(400), AS_OF_DATE
        )
    )
    calendar_df = create_df(
        spark,
        calendar(
            days_ago(400),
            days_ago(-30),
            {days_ago(age): "Feast" for age in holiday_ages},
        ),
        CALENDAR_SCHEMA,
    )

    forecast_df = forecast.forecast(daily_revenue_df, calendar_df, AS_OF_DATE)

    assert collect_as_multiset(
        forecast_df.where("restaurant_id = 'closed'"), "forecast_revenue"
    ) == {(0,): 28}
    for day, revenue in collect_as_dict(
        forecast_df.where("restaurant_id = 'r'"), "forecast_date", "forecast_revenue"
    ).items():
        assert revenue == pytest.approx(
            1000 * (2 if day.weekday() == 5 else 3 if day == days_ago(-10) else 1),
            rel=0.15,
        )


def test_recommendations_exclude_purchased_items_and_beat_popularity_without_leakage(
    spark, medium
):
    purchases_sql = """
        SELECT DISTINCT o.user_id, item, o.order_date > '2025-12-13'
        FROM $lines JOIN $customer_orders o USING (order_id) WHERE item IS NOT NULL
    """
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    buyer_counts = defaultdict(int)
    for user, name, is_holdout in zip(
        *run_duckdb_query(medium, purchases_sql).to_pydict().values()
    ):
        (holdout_items if is_holdout else train_items)[user].add(name)
        if not is_holdout:
            buyer_counts[name] += 1
    items_by_popularity = sorted(
        buyer_counts, key=lambda name: (-buyer_counts[name], name)
    )

    backtest_df = predictions.item_recommendations(spark, medium)
    recommendations_by_user = defaultdict(list)
    for row in backtest_df.orderBy("item_rank").collect():
        recommendations_by_user[row.user_id].append(row)
    hits = baseline_hits = 0
    for user, purchased in train_items.items():
        candidates, recommendations = [
            name for name in items_by_popularity if name not in purchased
        ], recommendations_by_user.pop(user, [])
        assert [row.item_rank for row in recommendations] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert recommendations == sorted(
            recommendations, key=lambda row: (-row.score, row.item)
        )
        assert all(
            row.item in candidates and row.hit == (row.item in holdout_items[user])
            for row in recommendations
        )
        hits += sum(row.hit for row in recommendations)
        baseline_hits += len(holdout_items[user].intersection(candidates[:5]))
    assert not recommendations_by_user
    assert hits > 1.15 * baseline_hits

    items_df = FolderSource(spark, medium).items
    train_df = items_df.join(
        filter_orders_through(aggregate_order_lines(items_df), days_ago(90)),
        "order_id",
        "semi",
    )
    assert_rows_equal(
        recommend.backtest(train_df, days_ago(90), AS_OF_DATE).drop("hit"),
        backtest_df.drop("hit"),
    )


def test_recommendations_follow_simulated_preferences_over_popularity(spark):
    rng = random.Random(6)
    items = [
        item(None, item_name="tea"),
        item(-1, user=None, item_name="tea"),
        item(-2),
    ]
    for user_index in range(400):
        preference = "sweet" if user_index % 3 else "hot"
        for purchase_index, item_id in enumerate(rng.sample(range(20), 12)):
            purchase = {
                "user": f"{preference} {user_index}",
                "at": days_ago(100 if purchase_index else 10),
                "item_name": f" {preference} {item_id}",
            }
            items += [item(100 * user_index + purchase_index, **purchase)] * rng.choice(
                [1, 2]
            )

    backtest_pdf = recommend.backtest(
        create_df(spark, items), days_ago(90), AS_OF_DATE
    ).toPandas()

    assert len(backtest_pdf) == 5 * 400
    assert (
        backtest_pdf["item"].str.split().str[0]
        == backtest_pdf.user_id.str.split().str[0]
    ).all()
    assert backtest_pdf.hit.sum() > 400 / 2


def test_recommendations_capture_long_tail_preferences_in_large_catalog(
    spark, monkeypatch
):
    monkeypatch.setattr(recommend, "BLOCK_ITEMS", 500)
    rng = random.Random(8)
    preferences = [*range(10)] * 300 + [10, 11] * 100
    purchases = [
        (n, preference, item_id)
        for n, preference in enumerate(preferences)
        for item_id in rng.sample(range(100), 20)
    ]
    user_item_pairs = [
        (f"{preference} {n}", f"{preference} {item_id}")
        for n, preference, item_id in purchases
    ]
    purchases_df = materialize(
        create_dataframe(
            spark,
            user_item_pairs,
            schemas.struct(user_id=schemas.STRING, item=schemas.STRING),
        )
    )

    recommendations_pdf = recommend.suggestions(purchases_df).toPandas()

    assert len(recommendations_pdf) == 5 * len(preferences)
    assert (
        recommendations_pdf["item"].str.split().str[0]
        == recommendations_pdf.user_id.str.split().str[0]
    ).all()


@pytest.mark.parametrize("block", [1, 100])
def test_recommendations_are_complete_when_catalog_spans_multiple_blocks(
    spark, monkeypatch, block
):
    monkeypatch.setattr(recommend, "BLOCK_ITEMS", block)
    monkeypatch.setattr(recommend, "BLOCK_CUSTOMERS", block)
    purchases_by_user = {"all": "abcdef", "most": "abcd", "gaps": "abce", "one": "a"}
    user_item_pairs = [
        (user, name) for user, names in purchases_by_user.items() for name in names
    ]
    purchases_df = create_dataframe(
        spark,
        user_item_pairs,
        schemas.struct(user_id=schemas.STRING, item=schemas.STRING),
    )
    recommendations_by_user = defaultdict(dict)
    for row in recommend.suggestions(purchases_df, length=3).collect():
        recommendations_by_user[row.user_id][row.item_rank] = row.item
    assert {user: sorted(ranks) for user, ranks in recommendations_by_user.items()} == {
        "most": [1, 2],
        "gaps": [1, 2],
        "one": [1, 2, 3],
    }
    assert all(
        len(set(names.values()) - set(purchases_by_user[user])) == len(names)
        for user, names in recommendations_by_user.items()
    )


@pytest.mark.parametrize(
    "recencies, groups",
    [([5] * 4, 1), ([1, 1, 9, 400], 3), ([3] * 50 + [4, 5, 6, 7], 4)],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, recencies, groups
):
    rows = [
        {
            "user_id": f"u{n}",
            "segment": "Regular",
            "recency_days": days,
            "frequency_90d": 1,
            "monetary_90d": -1.0,
        }
        for n, days in enumerate(recencies)
    ]
    clusters_df = clusters.cluster_customers_by_rfm(
        create_df(spark, rows, schemas.CUSTOMER_RFM)
    )
    assert set(collect_as_multiset(clusters_df, "cluster", "z_monetary")) == {
        (cluster_index + 1, 0) for cluster_index in range(groups)
    }


def test_uplift_recovers_simulated_effect_despite_selection_bias(spark):
    # Membership is a confounder: members have higher baseline spend and get most discounts; only non-members respond (+15).
    rng, rows = random.Random(2), []
    for user_index in range(4000):
        is_member = user_index % 2
        user = f"{'member' if is_member else 'other'}{user_index}"
        is_treated = rng.random() < (0.7 if is_member else 0.2)
        outcome_spend = rng.uniform(5, 15) + (30 if is_member else 15 * is_treated)
        rows += [
            order(200, 10, user, loyal=is_member),
            order(40, 10, user, discount=2.0 * is_treated, loyal=is_member),
            order(20, round(outcome_spend, 2), user, loyal=is_member),
        ]
    uplift_pdf = uplift.estimate_discount_uplift(
        create_df(spark, rows, ORDERS_SCHEMA), AS_OF_DATE
    ).toPandas()
    means_by_membership = uplift_pdf.groupby(
        uplift_pdf.user_id.str.startswith("member")
    ).mean(numeric_only=True)
    assert len(uplift_pdf) == 4000 and (uplift_pdf.discount_cost == 2).all()
    assert (
        8 < means_by_membership.uplift[False] < 30
        and means_by_membership.worth_discounting[False] > 0.95
    )
    assert abs(means_by_membership.uplift[True]) < means_by_membership.uplift[False] / 3


def test_response_model_learns_from_past_campaigns_without_seasonal_bias_or_leakage(
    spark, lake
):
    # In the training campaigns only non-members respond (+15), and the high-season campaign treats most customers.
    # In the backtest campaign only members respond, which must not leak into the model.
    rng, rows, campaigns = random.Random(3), [], []
    for user_index in range(2000):
        is_member = user_index % 2
        user = f"{'member' if is_member else 'other'}{user_index}"
        rows.append(order(500, 20, user, loyal=is_member))
        for age, treatment_rate, baseline_spend, responder_membership in (
            (400, 0.8, 40, 0),
            (200, 0.3, 10, 0),
            (28, 0.5, 10, 1),
        ):
            is_treated = rng.random() < treatment_rate
            campaigns.append(
                {"user_id": user, "sent_on": days_ago(age), "held_out": not is_treated}
            )
            spend = (
                baseline_spend
                + rng.randrange(5)
                + 15 * (is_treated and is_member == responder_membership)
            )
            rows.append(order(age - 5, spend, user, loyal=is_member))
    campaigns.append(
        {"user_id": "stranger", "sent_on": days_ago(28), "held_out": False}
    )

    input_dfs = create_df(spark, rows, ORDERS_SCHEMA), create_df(
        spark, campaigns, schemas.DISCOUNT_CAMPAIGNS
    )
    backtest_pdf = scoring.score_response(*input_dfs, lake, AS_OF_DATE).toPandas()

    uplift_by_group = backtest_pdf.groupby(
        backtest_pdf.user_id.str.rstrip("0123456789")
    ).predicted_uplift.mean()
    assert len(backtest_pdf) == 2001 and set(backtest_pdf.sent_on) == {days_ago(28)}
    assert (
        11 < uplift_by_group["other"] < 19
        and abs(uplift_by_group["member"]) < 4
        and uplift_by_group["stranger"] == 0
    )
    assert lake.read(scoring.RESPONSE_SCORES, AS_OF_DATE).count() == 2000
