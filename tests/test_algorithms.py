"""Test ranking, connected components and frequent itemsets against brute-force results."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AS_OF_DATE,
    create_df,
    item,
    collect_as_dict,
    create_orders_df,
    collect_as_multiset,
)
from tillbook.operators import baskets, ranks, sparse
from tillbook.operators.components import connected_components
from tillbook.operators.customers import ltv_deciles
from tillbook.operators.households import compute_household_value
from tillbook.operators.snapshots import build_customer_snapshot
from tillbook.schemas import BIGINT, CUSTOMER_SNAPSHOT, DOUBLE, STRING, struct
from tillbook.session import session_settings
from tillbook.sources.literal import create_dataframe


def test_cumulative_counts_and_quantiles_match_brute_force(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.randrange(-20_000, 20_000) / 100 for _ in range(501)],
        "tied": [rng.choice([0.0, 0.0, 63.99, 64.0, 1e9]) for _ in range(200)],
        "pair": [1.0, 2.0],
        "single": [-5.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_dataframe(spark, rows, struct(kind=STRING, value=DOUBLE))
    counts_df = ranks.compute_cumulative_counts(df, ["kind"], "value")

    assert set(
        collect_as_multiset(counts_df, "kind", "value", "ties", "through", "population")
    ) == {
        (
            group,
            value,
            values.count(value),
            sum(other <= value for other in values),
            len(values),
        )
        for group, values in groups.items()
        for value in values
    }
    summary_df = counts_df.groupBy("kind").agg(
        ranks.quantile("value", 3, 4).alias("q"), ranks.median("value").alias("m")
    )
    assert collect_as_dict(summary_df, "kind", "q", "m") == {
        group: (sorted(values)[-(-3 * len(values) // 4) - 1], statistics.median(values))
        for group, values in groups.items()
    }


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        row_numbers = collect_as_dict(
            ranks.with_global_row_number(spark.range(100), F.desc("id")), "id", "place"
        )
    assert row_numbers == {number: 100 - number for number in range(100)}


@pytest.mark.parametrize("customers", [1, 3, 10, 27])
def test_tied_customers_are_distributed_across_deciles(spark, customers):
    rows = [
        {"user_id": f"u{n}", "ltv_to_date": 0.0, "as_of_date": AS_OF_DATE}
        for n in range(customers)
    ]
    snapshot_df = create_df(spark, rows, CUSTOMER_SNAPSHOT)
    decile_sizes = Counter(
        -(-10 * rank // customers) for rank in range(1, customers + 1)
    )
    assert collect_as_dict(
        ltv_deciles(snapshot_df), "decile", "customers", "revenue_share"
    ) == {decile: (size, None) for decile, size in decile_sizes.items()}


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = list(range(600))
    star = list(range(1000, 1300))
    degenerate_edges = [(2000, 2001), (2001, 2000), (3000, 3000), (1, None)]
    edges = [*pairwise(chain), *((star[-1], leaf) for leaf in star), *degenerate_edges]
    nodes_by_component = defaultdict(list)
    for row in connected_components(
        create_dataframe(spark, edges, struct(node=BIGINT, other=BIGINT))
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        chain,
        star,
        [2000, 2001],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_households_are_not_linked_by_terminals_unknown_users_or_empty_cards(spark):
    # Account names and card numbers are synthetic.
    cards_by_user = {
        "anna": ["1"],
        "ben": ["1", "2", "2"],
        "cleo": ["2", *(f"c{n}" for n in range(19))],
        "dara": ["3", ""],
        "eli": ["4", ""],
        "terminal": ["3", "4", *(f"t{n}" for n in range(19))],
    }
    card_uses = [
        (user, card, AS_OF_DATE)
        for user in cards_by_user
        for card in cards_by_user[user]
    ] + [("undated", card, None) for card in "34"]
    items = [
        item(n, user=user, loyalty_card=card, at=order_date)
        for n, (user, card, order_date) in enumerate(card_uses)
    ]
    households_df = compute_household_value(
        create_df(spark, items),
        build_customer_snapshot(create_orders_df(spark, items), AS_OF_DATE),
    )
    assert collect_as_dict(
        households_df, "user_id", "household_id", "household_accounts", "household_ltv"
    ) == {
        **dict.fromkeys(["anna", "ben", "cleo"], ("anna", 3, 240)),
        "dara": ("dara", 1, 20),
        "eli": ("eli", 1, 20),
        "terminal": ("terminal", 1, 210),
    }


@pytest.mark.parametrize("filter_slots", [sparse.SLOTS, 1])
def test_frequent_itemsets_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_slots
):
    monkeypatch.setattr(sparse, "SLOTS", filter_slots)
    rng = random.Random(5)
    menu = [f"dish {number}" for number in range(40)]
    orders = [
        set(rng.choices(menu, [1 / (n + 1) for n in range(40)], k=rng.randrange(1, 8)))
        for _ in range(400)
    ]
    orders += [set(menu[25:])] * 5 + [set(menu)]
    items = [
        item(order_id, name, item_name=name)
        for order_id, names in enumerate(orders)
        for name in names
    ]

    support_counts = Counter(
        itemset
        for names in orders
        for size in (2, 3, 4)
        for itemset in combinations(sorted(names), size)
    )
    itemsets_df = baskets.find_frequent_itemsets(create_df(spark, items))
    assert collect_as_dict(itemsets_df, "item_set", "baskets") == {
        " | ".join(itemset): n for itemset, n in support_counts.items() if n >= 5
    }
