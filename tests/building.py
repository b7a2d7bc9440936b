"""Builders for small input tables. Rows are dicts, and omitted columns are null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.queries.common import DEFAULT_SETTINGS
from tallyard.sources.schemas import INPUT_SCHEMAS, to_ddl

Row = dict[str, Any]

SETTINGS = DEFAULT_SETTINGS
TODAY = SETTINGS.business_date
HIERARCHY = {"dept": 1, "item_class": 2, "subclass": 3}


def day(offset: int) -> date:
    """Return the date `offset` days after the business date."""
    return TODAY + timedelta(days=offset)


def _floats_to_decimals(value: Any) -> Any:
    """Recursively convert floats to decimals with the same digits, as the tables have no doubles."""
    if isinstance(value, dict):
        return {name: _floats_to_decimals(field) for name, field in value.items()}
    if isinstance(value, list):
        return [_floats_to_decimals(element) for element in value]
    return Decimal(str(value)) if isinstance(value, float) else value


def write_table(path: Path, name: str, rows: Iterable[Row]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_SCHEMAS[name])))
    pq.write_table(pa.Table.from_pylist(_floats_to_decimals(list(rows)), schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Row]]) -> str:
    assert set(tables) <= set(INPUT_SCHEMAS)
    for name in INPUT_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_movement(
    tran_id: str, item: str | None, code: int, units: Any, cost: Any = None, **more
) -> Row:
    """Build a feed or ledger row for store 100."""
    defaults = {"loc": 100, "loc_type": "S", "tran_date": TODAY, **HIERARCHY}
    values = {"tran_code": code, "units": units, "total_cost": cost}
    return {"tran_id": tran_id, "item": item, **defaults, **values, **more}


def make_rule(
    code: int, sign: str | None, reason: int | None = None, counts: str = "Y"
) -> Row:
    return {
        "code": code,
        "reason": reason,
        "commission_ind": counts,
        "commission_sign": sign,
    }


RULES = [
    make_rule(1, "-"),
    make_rule(4, "+"),
    make_rule(20, "+", counts="N"),
    make_rule(22, "+", 2),
    make_rule(23, None),
]


def catalog_item(item: str, **more) -> Row:
    """Build a commission item that is eligible for expenses and has a VAT rate."""
    return {
        "item": item,
        **HIERARCHY,
        "comm_flags": ["Y"],
        "item_attributes": [{"uda_id": 10, "uda_value": 2}],
        "vat_rates": [{"vat_region": 1000, "active_date": day(-500), "vat_rate": 25}],
        **more,
    }


def make_pack(item: str, contents: Iterable[tuple[str | None, Any]], **more) -> Row:
    """Build a catalog row for a buyer pack."""
    components = [
        {"item": component, "pack_qty": quantity} for component, quantity in contents
    ]
    return catalog_item(
        item, **{"pack_type": "B", "pack_components": components, **more}
    )


def source(item: str, supplier: int = 7, country: str = "DE", **more) -> Row:
    """Build an item source flagged as the primary supplier and country."""
    key = {"item": item, "supplier": supplier, "origin_country_id": country}
    return {
        **key,
        "supp_pack_size": 6,
        "primary_supp_ind": "Y",
        "primary_country_ind": "Y",
        **more,
    }


def make_cost(
    item: str, net_cost: Any, currency: str | None = "EUR", since: int = -60, **more
) -> Row:
    """Build a primary cost row at the costing location."""
    key = {"item": item, "supplier": 7, "origin_country_id": "DE", "loc": 29999}
    price = {"active_date": day(since), "net_cost": net_cost, "currency_code": currency}
    return {**key, **price, "primary_supp_country_ind": "Y", **more}


def price_event(item: str, on: int = -30) -> Row:
    return {"item": item, "loc": 29999, "tran_type": 0, "action_date": day(on)}


def make_rate(currency: str, rate: Any, since: int = -400) -> Row:
    currency_pair = {
        "from_currency": currency,
        "to_currency": "EUR",
        "exchange_type": "C",
    }
    return {**currency_pair, "effective_date": day(since), "exchange_rate": rate}


def make_expense(item: str, code: str | None, value: Any, supplier: int = 7) -> Row:
    return {
        "item": item,
        "supplier": supplier,
        "expense_code": code,
        "est_exp_value": value,
    }


def make_transfer_line(item: str | None, quantity: Any, **more) -> Row:
    return {"tsf_seq_no": 1, "item": item, "tsf_qty": quantity, "tsf_cost": 2, **more}


def transfer(tsf_no: int, status: str, *lines: Row, **more) -> Row:
    """Build a transfer from store 100 to warehouse 200."""
    route = {"from_loc": 100, "from_loc_type": "S", "to_loc": 200, "to_loc_type": "W"}
    header = {"tsf_no": tsf_no, "status": status, "create_date": day(-3), **route}
    return {**header, "tsf_lines": list(lines), **more}


def make_shipment_line(
    shipment: int, tsf_no: int, item: str, quantity: Any, **more
) -> Row:
    """Build a shipment line awaiting receipt at location 200."""
    header = {"shipment": shipment, "bol_no": f"B{shipment}", "to_loc": 200}
    line_fields = {"item": item, "qty_expected": quantity, "status_code": "A"}
    return {**header, "distro_no": tsf_no, "distro_type": "T", **line_fields, **more}
