"""Tests for landed cost rules. Each item in the test data covers one scenario."""

from __future__ import annotations

from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyard.functions.decimals import per_unit, extended_cost
from tallyard.queries import reports, settlement_steps
from tests.building import (
    RULES,
    catalog_item,
    make_cost,
    day,
    make_expense,
    make_movement,
    make_pack,
    price_event,
    make_rate,
    source,
)
from tests.comparing import rows


def make_attributes(*values: int) -> list[dict]:
    return [{"uda_id": 10, "uda_value": value} for value in values]


CATALOG = [
    *map(
        catalog_item,
        ("future price", "duty", "null cost", "null rate", "no rate", "demoted"),
    ),
    *map(catalog_item, ("two suppliers", "unpriced", "other supplier")),
    catalog_item("future vat", vat_rates=[{"vat_region": 1000, "active_date": day(1)}]),
    catalog_item("no attribute", item_attributes=[]),
    make_pack("both flags", [("part", 2)], item_attributes=make_attributes(1, 2)),
    make_pack("repeated part", [("part", 2), ("part", 2)]),
    make_pack("empty pack", []),
    make_pack("vendor pack", [("part", 2)], pack_type="V"),
]
ITEMS = [row["item"] for row in CATALOG]
SPECIAL_COSTS = [
    make_cost("future price", 1, "USD"),
    make_cost("null cost", None),
    make_cost("null rate", 1, "CHF"),
    make_cost("no rate", 1, "NOK"),
    make_cost("demoted", 1),
    make_cost("demoted", 2, since=-1, primary_supp_country_ind="N"),
    make_cost("two suppliers", 5, supplier=3),
    make_cost("two suppliers", 1),
    make_cost("other supplier", 1, supplier=8),
]


@pytest.fixture(scope="module")
def folder(make_dir) -> str:
    default_cost_items = set(ITEMS) - {row["item"] for row in SPECIAL_COSTS}
    return make_dir(
        tran_feed=[make_movement(item, item, 1, 2) for item in ITEMS],
        code_rules=RULES,
        item_catalog=CATALOG,
        item_sources=[*map(source, ITEMS), source("two suppliers", 3)],
        cost_history=[
            *SPECIAL_COSTS,
            *(make_cost(item, 10) for item in default_cost_items),
        ],
        price_events=[price_event("future price", 10)]
        + [price_event(item) for item in ITEMS if item != "unpriced"],
        fx_rates=[
            make_rate("EUR", 1),
            *(
                make_rate("USD", rate, day_offset)
                for rate, day_offset in ((7, 0), (9, 5), (8, 5), (10, 11))
            ),
            make_rate("CHF", 2),
            make_rate("CHF", None, -31),
        ],
        item_expenses=[
            make_expense("part", "NCPKG", 0.25),
            make_expense("part", "NCPKG", 100, supplier=8),
            make_expense("duty", "MCDTY", 5),
            *(
                make_expense(item, "NCDTY", 1)
                for item in ("duty", "no attribute", "vendor pack")
            ),
            make_expense("empty pack", "NCDTY", 1),
        ],
    )


def test_costing_gaps_reports_reason_per_item(spark, folder):
    assert dict(rows(reports.costing_gaps(spark, folder), "item", "reason")) == {
        "demoted": "no_cost",
        "other supplier": "no_primary_supplier",
        "future vat": "no_vat",
        "unpriced": "no_price_date",
        "no rate": "no_rate",
        "null cost": "null_cost",
        "null rate": "null_cost",
    }


def test_missing_cost_posts_zero_and_null_cost_posts_null(spark, folder):
    postings_df = settlement_steps.post_commission_ledger(spark, folder)
    cost_by_item = dict(rows(postings_df, "item", "total_cost"))
    assert (
        cost_by_item["duty"],
        cost_by_item["demoted"],
        cost_by_item["null cost"],
    ) == (-22, 0, None)


AMOUNTS = st.decimals(-(10**7), 10**7, places=4)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS.filter(bool)), min_size=20))
@example([(Decimal("0.4995"), Decimal("0.0001")), (Decimal("-0.0001"), Decimal("0.5"))])
@example(
    [(Decimal("-0.0001"), Decimal(2)), (Decimal("499.9999"), Decimal("9999998.0001"))]
)
def test_products_and_quotients_round_half_up_without_double_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(20,4), b decimal(20,4)")
    results = df.select("a", "b", extended_cost("a", "b"), per_unit("a", "b")).collect()
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for a, b, product, quotient in results:
            assert (product, quotient) == (round(a * b, 4), round(a / b, 4))
