"""Synthetic tables that exercise the edge cases the schemas allow.

Values come from low-cardinality domains, so keys collide, dates tie and positions net to zero.
Nullable columns, array elements and their fields are frequently null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random
from typing import Any

from tests.building import Row, day

ITEMS = [
    "1",
    "01",
    "1 ",
    "",
    "a",
    "A",
    "é",
    "Ａ",
    "\U0001f600",
    "S/1",
    *"bcdefghijklmn",
]
ITEMS_WITH_UNKNOWN = [*ITEMS, "unknown"]
LOCS = [100, 100, 101, 9006, 9009, -5]
LOC_TYPES = ["S", "S", "S", "W", "s", "S/S"]
SUPPLIERS = [1, 2, 5_000_000_000]
COUNTRIES = ["DE", "de"]
CURRENCIES = ["EUR", "EUR", "USD", "USD", "JPY", "usd"]
FLAGS = ["Y", "Y", "Y", "Y", "Y", "N", "y"]
TRANSFER_NUMBERS = list(range(7_000_000_001, 7_000_000_041))
DAYS = [
    day(n) for n in (-400, -170, -166, -100, -46, -45, -16, -15, -14, -1, 0, 0, 1, 40)
]
DAYS_WITH_EXTREMES = [*DAYS, date(1900, 1, 1), date(9999, 12, 31)]
TIMESTAMPS = [
    datetime(2024, 7, 1) + timedelta(hours=hours, microseconds=micros)
    for hours, micros in product((-2205, -24, 0, 5, 24, 48), (-1, 0, 0, 1))
]
QUANTITIES = [*map(Decimal, "1 1 1 2 3 -1 -2 0 0.5 0.0001 0.3333 7.0005".split())]
AMOUNTS = [
    *map(Decimal, "1 1 2 10 0 -3 0.0001 0.4995 1.0005 33.3333 98765.4321".split())
]
RATES = [*map(Decimal, "1 0.5 0.9123456789 0.0000500000 7.5345 0".split())]
TEXTS = [
    "",
    " ",
    "till",
    ' a, "b" ',
    "x\\",
    "two\nlines",
    "\r",
    "\r\n",
    "größe",
    "null",
    "\\N",
    "#",
]


class _RandomDataGenerator(Random):
    def maybe(self, values: Sequence[Any]) -> Any:
        return None if self.random() < 0.08 else self.choice(values)

    def row(self, required: dict[str, Sequence], **nullable: Sequence) -> Row:
        return {
            **{name: self.choice(values) for name, values in required.items()},
            **{name: self.maybe(values) for name, values in nullable.items()},
        }

    def rows(
        self, count: int, required: dict[str, Sequence], **nullable: Sequence
    ) -> list[Row]:
        """Generate `count` rows and append duplicates of 10% of them."""
        generated = [self.row(required, **nullable) for _ in range(count)]
        return generated + self.sample(generated, count // 10)

    def entries(self, max_length: int, make_element: Callable[[], Any]) -> list | None:
        length = self.choice([0, *range(1, max_length + 1), *range(1, max_length + 1)])
        return self.maybe([[self.maybe([make_element()]) for _ in range(length)]])


def _generate_movements(
    rng: _RandomDataGenerator, count: int, codes: list[int], timestamp_column: str
) -> list[Row]:
    """Generate feed or ledger rows. Some IDs collide or resemble pipeline-generated IDs."""
    hierarchy_values = [1] * 12 + [2]
    rows = rng.rows(
        count,
        {"loc": LOCS, "loc_type": LOC_TYPES, "tran_code": codes},
        item=ITEMS_WITH_UNKNOWN,
        dept=hierarchy_values,
        item_class=hierarchy_values,
        subclass=hierarchy_values,
        tran_date=DAYS,
        units=[*QUANTITIES * 3, Decimal("99999999.9999")],
        total_cost=AMOUNTS,
        total_retail=AMOUNTS,
        ref_no_1=[*TRANSFER_NUMBERS[:6], TRANSFER_NUMBERS[-1] + 9],
        gl_ref_no=[1, 1, 2],
        pgm_name=TEXTS,
        vat_rate=RATES,
        **{timestamp_column: TIMESTAMPS},
    )
    prefixes = ["T", "CS", "CS1-"]
    return [
        {**row, "tran_id": f"{rng.choice(prefixes)}{n}"} for n, row in enumerate(rows)
    ]


def _generate_catalog_item(rng: _RandomDataGenerator, item: str) -> Row:
    subsequent_items = ITEMS_WITH_UNKNOWN[ITEMS_WITH_UNKNOWN.index(item) + 1 :]
    components = subsequent_items * 8 + ITEMS[:3]
    return {
        "item": item,
        **rng.row({"dept": [1] * 9 + [2]}),
        **rng.row({}, pack_type="BBBVb", item_desc=TEXTS, standard_uom=["EA"]),
        "item_class": 1,
        "subclass": 1,
        "comm_flags": rng.entries(3, lambda: rng.choice(FLAGS)),
        "item_attributes": rng.entries(
            3, lambda: rng.row({}, uda_id=[10, 10, 10, 11], uda_value=[1, 2, 3])
        ),
        "pack_components": rng.entries(
            4, lambda: rng.row({}, item=components, pack_qty=QUANTITIES)
        ),
        "vat_rates": rng.entries(
            6,
            lambda: rng.row(
                {}, vat_region=[1000] * 5 + [1], active_date=DAYS, vat_rate=RATES
            ),
        ),
    }


def _generate_transfer(rng: _RandomDataGenerator, tsf_no: int) -> Row:
    def generate_line() -> Row:
        quantities = dict.fromkeys(("tsf_qty", "ship_qty", "cancelled_qty"), QUANTITIES)
        return rng.row(
            {},
            tsf_seq_no=[1, 2],
            item=ITEMS_WITH_UNKNOWN[-8:],
            tsf_cost=AMOUNTS,
            **quantities,
        )

    route = {
        "from_loc": LOCS,
        "to_loc": LOCS,
        "from_loc_type": LOC_TYPES,
        "to_loc_type": LOC_TYPES,
    }
    header = rng.row(
        {**route, "status": "IIAASSSCDs", "create_date": DAYS},
        tsf_parent_no=[*TRANSFER_NUMBERS, tsf_no, 5, TRANSFER_NUMBERS[-1] + 3],
        context_type=["COMM", "COMM", "comm", "PROM"],
        close_date=DAYS,
    )
    array_columns = {
        "tsf_lines": rng.entries(8, generate_line),
        "close_queue": rng.entries(3, lambda: rng.choice("TTPt")),
    }
    return {**header, "tsf_no": tsf_no, **array_columns}


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    rng = _RandomDataGenerator(seed)
    source_key = {
        "item": ITEMS_WITH_UNKNOWN,
        "supplier": SUPPLIERS,
        "origin_country_id": COUNTRIES,
    }
    balances = dict.fromkeys(
        ("on_hand", "reserved", "expected", "in_transit"), QUANTITIES
    )
    return {
        "tran_feed": _generate_movements(
            rng, 1500, [1, 1, 4, 4, 22, 22, 23, 95], "tran_data_timestamp"
        ),
        "stock_ledger": _generate_movements(
            rng, 700, [30, 30, 32, 32, 95, 1], "ledger_timestamp"
        ),
        "code_rules": rng.rows(
            16,
            {"code": [1, 4, 22, 22, 95]},
            reason=[1, 2, None],
            commission_ind=FLAGS,
            commission_sign=["+", "+", "-", "-", "-", "+ "],
        ),
        "item_catalog": [_generate_catalog_item(rng, item) for item in ITEMS],
        "item_sources": [
            {
                **dict(zip(source_key, key)),
                **rng.row(
                    {},
                    supp_pack_size=QUANTITIES,
                    primary_supp_ind=FLAGS,
                    primary_country_ind=FLAGS,
                ),
            }
            for key in product(*source_key.values())
            if rng.random() < 0.45
        ],
        "cost_history": rng.rows(
            900,
            {
                **source_key,
                "loc": [29999] * 5 + [100],
                "active_date": DAYS_WITH_EXTREMES,
            },
            net_cost=AMOUNTS,
            currency_code=[*CURRENCIES, "NOK"],
            primary_supp_country_ind=FLAGS,
        ),
        "price_events": rng.rows(
            90,
            {"item": ITEMS_WITH_UNKNOWN},
            loc=[29999] * 5 + [1],
            tran_type=[0, 2, 4],
            action_date=DAYS_WITH_EXTREMES,
        ),
        "item_expenses": rng.rows(
            150,
            {"item": ITEMS_WITH_UNKNOWN, "supplier": SUPPLIERS},
            expense_code=[
                "NCDTY",
                "MCDTY",
                "MCOWT",
                "NCOWT",
                "NCFEE2",
                "ncpkg",
                "MCEXC ",
            ],
            est_exp_value=[*AMOUNTS, None, None],
        ),
        "fx_rates": rng.rows(
            70,
            {"from_currency": CURRENCIES, "to_currency": ["EUR"] * 5 + ["USD"]},
            exchange_type="CCCCO",
            effective_date=DAYS_WITH_EXTREMES,
            exchange_rate=RATES,
        ),
        "transfer_docs": [
            _generate_transfer(rng, tsf_no) for tsf_no in TRANSFER_NUMBERS
        ],
        "shipment_lines": rng.rows(
            110,
            {"shipment": range(1, 40), "item": ITEMS_WITH_UNKNOWN[-5:]},
            bol_no=["BOL45", "BOL", "9", "10", "b", "BOL" + "9" * 25],
            to_loc=[*LOCS, 777],
            carton=["c1", "c2"],
            distro_no=[*TRANSFER_NUMBERS, TRANSFER_NUMBERS[-1] + 20],
            distro_type="TTTTAt",
            qty_expected=QUANTITIES,
            status_code="AAHRr",
        ),
        "item_stock": [
            {"item": item, "loc": loc, **rng.row({"loc_type": LOC_TYPES}, **balances)}
            for item, loc in product(ITEMS_WITH_UNKNOWN, sorted(set(LOCS)))
            if rng.random() < 0.5
        ],
    }
