"""Lineage from settled source transactions to the resulting documents and ledger rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallyard import codes
from tallyard.functions.decimals import extended_cost
from tallyard.functions.identifiers import posting_id, transfer_row_id
from tallyard.operators.joins import join_lookup
from tallyard.operators.netting import (
    POSITION_KEY,
    explode_by_multiplier,
    add_signed_measures,
)
from tallyard.operators.transfers import GROUP_KEY, LEG_KEY


def build_leg_links(legs: DataFrame, serial: int) -> DataFrame:
    """Link each work group leg to its transfer, its last two ledger rows and the last posting.

    "Last" refers to the item that sorts highest. IDs are computed rather than looked up, so lineage
    can be built before the ledger rows. A transfer without lines gets null transfer row IDs.
    """

    def build_last_row_id(code: int) -> Column:
        row_id = transfer_row_id(serial, lit(code), col("tsf_no"), col("n_lines"))
        return when(col("n_lines") > 0, row_id)

    return legs.select(
        *LEG_KEY,
        col("tsf_no").alias("ref_tsf_no"),
        build_last_row_id(codes.TRANSFER_IN).alias("id_30"),
        build_last_row_id(codes.TRANSFER_OUT).alias("id_32"),
        posting_id(serial, *map(col, ("loc", "loc_type", "posting_item"))).alias(
            "id_95"
        ),
        "line_item",
        "posting_item",
    )


def build_link_lineage(settled: DataFrame, leg_links: DataFrame) -> DataFrame:
    """Explode settled transactions by multiplier and join each to both legs of its work group.

    Links from `build_leg_links` are group-level, so they may reference rows of another item. Use
    `build_item_lineage` to trace a transaction to its own item.
    """
    exploded = explode_by_multiplier(settled).select("tran_id", "item", *GROUP_KEY)
    return join_lookup(exploded, leg_links, GROUP_KEY).select(
        "tran_id", "item", *leg_links.columns
    )


def build_item_lineage(settled: DataFrame, serial: int) -> DataFrame:
    """Link each transaction of a valued position to its own posting and its share of the cost."""
    return add_signed_measures(settled).select(
        "tran_id",
        *POSITION_KEY,
        "signed_units",
        extended_cost("signed_units", "unit_cost").alias("own_cost"),
        posting_id(serial, *map(col, POSITION_KEY)).alias("id_95"),
        col("net_units").alias("posted_units"),
        "posted_cost",
    )
