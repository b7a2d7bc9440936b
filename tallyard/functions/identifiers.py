"""ID generation for new ledger rows and bills of lading.

IDs are derived deterministically from business keys, so a task retried after executor loss
generates the same values. Each ID embeds a serial number that can be parsed from stored IDs;
choosing an unused serial guarantees that new IDs do not collide with existing ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    url_encode,
    when,
)

from tallyard import codes

ROW_ID_PREFIX = "CS"
BILL_PREFIX = "BOL"


def transfer_row_id(
    serial: int, tran_code: Column, tsf_no: Column, line_no: Column
) -> Column:
    """Build the tran_id for one side of a transfer line, e.g. CS3-30-7000000012-5."""
    return concat_ws("-", lit(f"{ROW_ID_PREFIX}{serial}"), tran_code, tsf_no, line_no)


def posting_id(serial: int, loc: Column, loc_type: Column, item: Column) -> Column:
    """Build the tran_id for a commission posting, e.g. CS3-95-100-S/4711.

    The location type is URL-encoded to prevent ID collisions between positions.
    """
    prefix = lit(f"{ROW_ID_PREFIX}{serial}-{codes.COMMISSION_POSTING}")
    return concat(concat_ws("-", prefix, loc, url_encode(loc_type)), lit("/"), item)


def reversal_id(serial: int, tran_id: Column) -> Column:
    """Build the tran_id for a row's reversal entry, e.g. CS5-R-CS3-95-100-S/4711."""
    return concat(lit(f"{ROW_ID_PREFIX}{serial}-R-"), tran_id)


def original_tran_id(tran_id: Column | str) -> Column:
    """Extract the original tran_id from a reversal entry's tran_id."""
    return regexp_replace(tran_id, f"^{ROW_ID_PREFIX}[0-9]+-R-", "")


def has_serial(serial: int) -> Column:
    """Return whether a row's tran_id was generated with the given serial number."""
    return col("tran_id").startswith(f"{ROW_ID_PREFIX}{serial}-")


def bill_of_lading(shipment: Column) -> Column:
    """Build the bol_no for a new shipment."""
    return concat(lit(BILL_PREFIX), shipment.cast("string"))


def extract_number_after(prefix: str, id_col: str) -> Column:
    """Extract the number following the prefix in an ID column, or null if there is none."""
    digits = regexp_extract(id_col, f"^{prefix}([0-9]+)", 1)
    return when(col(id_col).startswith(prefix) & (digits != ""), digits).try_cast(
        "bigint"
    )
