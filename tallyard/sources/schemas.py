"""Schema definitions for all input and output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyard.functions.decimals import AMOUNT, QUANTITY, RATE, UNIT_COST, UNROUNDED

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the given columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def add_missing_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Add any columns missing from the DataFrame as typed nulls."""
    existing_columns = set(df.columns)
    null_exprs = (
        f"CAST(NULL AS {columns[name]}) AS {name}"
        for name in columns
        if name not in existing_columns
    )
    return df.selectExpr("*", *null_exprs)


def pick_columns(columns: Columns, *names: str) -> Columns:
    """Return a schema with only the named columns, in the order given."""
    return {name: columns[name] for name in names}


def _array_of_struct(**columns: str) -> str:
    return f"array<struct<{to_ddl(columns)}>>"


def _widen(columns: Columns, *names: str) -> Columns:
    return {**columns, **dict.fromkeys(names, AMOUNT)}


_HIERARCHY_COLUMNS = {"dept": "int", "item_class": "int", "subclass": "int"}
_LOCATION_COLUMNS = {"loc": "bigint", "loc_type": "string"}
_POSITION_COLUMNS = {**_LOCATION_COLUMNS, "item": "string"}
_GROUP_COLUMNS = {**_LOCATION_COLUMNS, "net_sign": "int"}
_ROUTE_COLUMNS = {
    "from_loc_type": "string",
    "from_loc": "bigint",
    "to_loc_type": "string",
    "to_loc": "bigint",
}
_MOVEMENT_COLUMNS = {
    "tran_id": "string",
    "item": "string",
    **_HIERARCHY_COLUMNS,
    "pack_ind": "string",
    "loc_type": "string",
    "loc": "bigint",
    "tran_date": "date",
    "tran_code": "int",
    "adj_code": "string",
    "units": QUANTITY,
    "total_cost": AMOUNT,
    "total_retail": AMOUNT,
    "ref_no_1": "bigint",
    "ref_no_2": "bigint",
    "gl_ref_no": "bigint",
    "old_unit_retail": AMOUNT,
    "new_unit_retail": AMOUNT,
    "pgm_name": "string",
    "sales_type": "string",
    "vat_rate": RATE,
    "av_cost": AMOUNT,
    "ref_pack_no": "string",
}

FEED_SCHEMA = {**_MOVEMENT_COLUMNS, "tran_data_timestamp": "timestamp_ntz"}
# Deduplication key: feed rows that match on all of these columns are the same transaction.
TRANSACTION_CONTENT_COLUMNS = tuple(name for name in FEED_SCHEMA if name != "tran_id")
LEDGER_SCHEMA = {**_MOVEMENT_COLUMNS, "ledger_timestamp": "timestamp_ntz"}
HISTORY_SCHEMA = {
    **FEED_SCHEMA,
    "post_date": "date",
    "supplier_id": "bigint",
    "to_loc": "bigint",
}
TRANSFER_HEADER_SCHEMA = {
    "tsf_no": "bigint",
    "tsf_parent_no": "bigint",
    **_ROUTE_COLUMNS,
    "exp_dc_date": "date",
    "dept": "int",
    "inventory_type": "string",
    "tsf_type": "string",
    "status": "string",
    "freight_code": "string",
    "routing_code": "string",
    "create_date": "date",
    "create_id": "string",
    "approval_date": "date",
    "approval_id": "string",
    "delivery_date": "date",
    "close_date": "date",
    "ext_ref_no": "string",
    "repl_tsf_approve_ind": "string",
    "comment_desc": "string",
    "context_type": "string",
    "context_value": "string",
}
TRANSFER_LINE_SCHEMA = {
    "tsf_seq_no": "int",
    "item": "string",
    "tsf_qty": QUANTITY,
    "tsf_cost": UNIT_COST,
    "supp_pack_size": QUANTITY,
    "publish_ind": "string",
    "updated_by_rms_ind": "string",
    "ship_qty": QUANTITY,
    "cancelled_qty": QUANTITY,
}
# These header columns are denormalized onto every line to avoid joining lines to headers.
DENORMALIZED_HEADER_COLUMNS = pick_columns(
    TRANSFER_HEADER_SCHEMA, "tsf_no", "status", "close_date", *_ROUTE_COLUMNS
)
SHIPMENT_LINE_SCHEMA = {
    "shipment": "bigint",
    "bol_no": "string",
    "to_loc": "bigint",
    "item": "string",
    "carton": "string",
    "distro_no": "bigint",
    "distro_type": "string",
    "qty_expected": QUANTITY,
    "weight_received": QUANTITY,
    "weight_received_uom": "string",
    "status_code": "string",
    "qty_received": QUANTITY,
    "receive_date": "date",
}
STOCK_BALANCES = ("on_hand", "reserved", "expected", "in_transit")
STOCK_SCHEMA = {
    "item": "string",
    **_LOCATION_COLUMNS,
    **dict.fromkeys(STOCK_BALANCES, QUANTITY),
}
_SOURCE_COLUMNS = {
    "item": "string",
    "supplier": "bigint",
    "origin_country_id": "string",
}
_COST_COLUMNS = {
    "active_date": "date",
    "net_cost": UNIT_COST,
    "currency_code": "string",
}
_POSTING_COLUMNS = {
    **_POSITION_COLUMNS,
    **_HIERARCHY_COLUMNS,
    "tran_code": "int",
    "gl_ref_no": "bigint",
    "tran_date": "date",
    "units": AMOUNT,
    "unit_cost": AMOUNT,
    "total_cost": AMOUNT,
}
_FINDING_COLUMNS = {"check_name": "string", "tsf_no": "bigint", "tran_id": "string"}
_NET_COLUMNS = {"n_rows": "bigint", "net_units": AMOUNT, "net_amount": AMOUNT}

INPUT_SCHEMAS: Mapping[str, Columns] = {
    "tran_feed": FEED_SCHEMA,
    "stock_ledger": LEDGER_SCHEMA,
    "code_rules": {
        "code": "int",
        "reason": "bigint",
        "commission_ind": "string",
        "commission_sign": "string",
    },
    "item_catalog": {
        "item": "string",
        **_HIERARCHY_COLUMNS,
        "item_desc": "string",
        "standard_uom": "string",
        "pack_type": "string",
        "comm_flags": "array<string>",
        "item_attributes": _array_of_struct(uda_id="int", uda_value="int"),
        "pack_components": _array_of_struct(item="string", pack_qty=QUANTITY),
        "vat_rates": _array_of_struct(
            vat_region="int", active_date="date", vat_rate=RATE
        ),
    },
    "item_sources": {
        **_SOURCE_COLUMNS,
        "supp_pack_size": QUANTITY,
        "primary_supp_ind": "string",
        "primary_country_ind": "string",
    },
    "cost_history": {
        **_SOURCE_COLUMNS,
        "loc": "bigint",
        **_COST_COLUMNS,
        "primary_supp_country_ind": "string",
    },
    "price_events": {
        "item": "string",
        "loc": "bigint",
        "tran_type": "int",
        "action_date": "date",
    },
    "item_expenses": {
        "item": "string",
        "supplier": "bigint",
        "expense_code": "string",
        "est_exp_value": UNIT_COST,
    },
    "fx_rates": {
        "from_currency": "string",
        "to_currency": "string",
        "exchange_type": "string",
        "effective_date": "date",
        "exchange_rate": RATE,
    },
    "transfer_docs": {
        **TRANSFER_HEADER_SCHEMA,
        "tsf_lines": _array_of_struct(**TRANSFER_LINE_SCHEMA),
        "close_queue": "array<string>",
    },
    "shipment_lines": SHIPMENT_LINE_SCHEMA,
    "item_stock": STOCK_SCHEMA,
}

# The only constraints the jobs rely on: these columns are non-null and these keys are unique.
REQUIRED_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "tran_feed": ("tran_id", *_LOCATION_COLUMNS, "tran_code"),
    "stock_ledger": ("tran_id", *_LOCATION_COLUMNS, "tran_code"),
    "code_rules": ("code",),
    "item_catalog": ("item", *_HIERARCHY_COLUMNS),
    "item_sources": tuple(_SOURCE_COLUMNS),
    "cost_history": (*_SOURCE_COLUMNS, "loc", "active_date"),
    "price_events": ("item",),
    "item_expenses": ("item", "supplier"),
    "fx_rates": ("from_currency", "to_currency"),
    "transfer_docs": ("tsf_no", *_ROUTE_COLUMNS, "status", "create_date"),
    "shipment_lines": ("shipment", "item"),
    "item_stock": ("item", *_LOCATION_COLUMNS),
}
UNIQUE_KEYS: Mapping[str, tuple[str, ...]] = {
    "tran_feed": ("tran_id",),
    "stock_ledger": ("tran_id",),
    "item_catalog": ("item",),
    "item_sources": tuple(_SOURCE_COLUMNS),
    "transfer_docs": ("tsf_no",),
    "item_stock": ("item", "loc"),
}


@dataclass(frozen=True)
class OutputTable:
    """The definition of a table published by runs.

    Attributes:
        columns: The table schema.
        key: The upsert key columns, also used to hash-partition the table into buckets.
        day: The date column to partition by instead. Must be part of the key, if there is one.
    """

    columns: Columns
    key: tuple[str, ...] = ()
    day: str | None = None


# Quantity columns that can hold the net total of a batch use a wider decimal type than the
# input, because a large chain's best-selling item overflows eight digits.
OUTPUT_TABLES: Mapping[str, OutputTable] = {
    "tran_feed": OutputTable(_widen(FEED_SCHEMA, "units")),
    "stock_ledger": OutputTable(_widen(LEDGER_SCHEMA, "units")),
    "history": OutputTable(_widen(HISTORY_SCHEMA, "units")),
    "item_stock": OutputTable(
        _widen(STOCK_SCHEMA, *STOCK_BALANCES), key=UNIQUE_KEYS["item_stock"]
    ),
    "transfer_headers": OutputTable(TRANSFER_HEADER_SCHEMA),
    "transfer_lines": OutputTable(
        {
            **DENORMALIZED_HEADER_COLUMNS,
            "line_no": "int",
            **_widen(
                TRANSFER_LINE_SCHEMA, "tsf_qty", "tsf_cost", "ship_qty", "cancelled_qty"
            ),
        }
    ),
    "close_queue": OutputTable({"doc": "bigint", "doc_type": "string"}),
    "shipment_lines": OutputTable(
        _widen(SHIPMENT_LINE_SCHEMA, "qty_expected", "qty_received")
    ),
    "staged_transactions": OutputTable(
        {
            "tran_id": "string",
            **_POSITION_COLUMNS,
            "abs_cost": AMOUNT,
            "abs_units": AMOUNT,
            "net_sign": "int",
            "row_no": "bigint",
        }
    ),
    "staged_positions": OutputTable(
        {
            **_POSITION_COLUMNS,
            **_HIERARCHY_COLUMNS,
            "n_flags": "int",
            **_NET_COLUMNS,
            "net_sign": "int",
            "supplier_id": "bigint",
            "n_sources": "bigint",
        }
    ),
    "staged_goods": OutputTable(
        {
            **_GROUP_COLUMNS,
            "first_tsf_no": "bigint",
            "line_no": "int",
            "item": "string",
            **_HIERARCHY_COLUMNS,
            "supplier_id": "bigint",
            "tsf_qty": AMOUNT,
            "tsf_cost": AMOUNT,
            "supp_pack_size": QUANTITY,
        }
    ),
    "landed_costs": OutputTable(
        {
            **_SOURCE_COLUMNS,
            **pick_columns(_COST_COLUMNS, "currency_code", "net_cost"),
            "exchange_rate": RATE,
            "expenses": UNROUNDED,
            "unit_cost": AMOUNT,
        }
    ),
    "commission_postings": OutputTable({**_POSTING_COLUMNS, "supplier_id": "bigint"}),
    "lineage": OutputTable(
        {
            "tran_id": "string",
            "item": "string",
            **_GROUP_COLUMNS,
            "leg": "string",
            "ref_tsf_no": "bigint",
            "id_30": "string",
            "id_32": "string",
            "id_95": "string",
            "line_item": "string",
            "posting_item": "string",
        }
    ),
    "work_groups": OutputTable(
        {
            **_GROUP_COLUMNS,
            "n_staged": "bigint",
            "n_postings": "bigint",
            "posted_units": AMOUNT,
            "n_lines": "bigint",
            "n_unsourced": "bigint",
            "n_ledger_rows": "bigint",
            "n_lineage": "bigint",
            "posting_item": "string",
            "line_item": "string",
            "first_tsf_no": "bigint",
        }
    ),
    "settlement_violations": OutputTable(
        {
            "check_name": "string",
            **_GROUP_COLUMNS,
            "item": "string",
            "tran_id": "string",
        }
    ),
    "document_violations": OutputTable(_FINDING_COLUMNS),
    "held_documents": OutputTable(_FINDING_COLUMNS),
    "assumed_locations": OutputTable(_LOCATION_COLUMNS),
    "transfer_outcomes": OutputTable({"tsf_no": "bigint", "outcome": "string"}),
    # State tables that keep the jobs idempotent.
    "booked_transfers": OutputTable({"tsf_no": "bigint"}),
    "copied_ledger_rows": OutputTable({"tran_id": "string"}),
    "reversed_runs": OutputTable({"run_id": "string"}),
    "seen_transactions": OutputTable(
        {
            "content_hash": "bigint",
            **pick_columns(FEED_SCHEMA, *TRANSACTION_CONTENT_COLUMNS),
        },
        day="tran_date",
    ),
    "quarantine": OutputTable({"held_from": "string", **_widen(FEED_SCHEMA, "units")}),
    "undated_transactions": OutputTable(_widen(FEED_SCHEMA, "units")),
    "rejected_records": OutputTable(
        {"file": "string", "reason": "string", "record": "string"}
    ),
    "daily_postings": OutputTable(
        pick_columns(
            _POSTING_COLUMNS,
            "tran_date",
            *_POSITION_COLUMNS,
            "units",
            "unit_cost",
            "total_cost",
        ),
        day="tran_date",
    ),
    "net_positions": OutputTable(
        {**_POSITION_COLUMNS, **_NET_COLUMNS, "net_sign": "int"},
        key=tuple(_POSITION_COLUMNS),
    ),
    "daily_commission": OutputTable(
        {
            "booking_day": "date",
            **_LOCATION_COLUMNS,
            **_NET_COLUMNS,
            "n_backdated": "bigint",
        },
        key=("booking_day", *_LOCATION_COLUMNS),
        day="booking_day",
    ),
    "current_costs": OutputTable(
        {**_SOURCE_COLUMNS, **_COST_COLUMNS, "is_primary": "boolean"},
        key=tuple(_SOURCE_COLUMNS),
    ),
    "transfer_sides": OutputTable(
        {
            **pick_columns(
                LEDGER_SCHEMA, "tran_id", "tran_code", "item", "ledger_timestamp"
            ),
            "tsf_no": "bigint",
            "units": AMOUNT,
            "booking_day": "date",
        },
        day="booking_day",
    ),
    "transfer_pairs": OutputTable(
        {
            "out_id": "string",
            "in_id": "string",
            "tsf_no": "bigint",
            "item": "string",
            "units_gap": AMOUNT,
        }
    ),
}
