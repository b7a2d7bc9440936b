"""Tests for nested packs and transfer chains too deep to traverse one level per iteration."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrame

from tallyard import Tables
from tallyard.operators.chains import transfer_chain_roots
from tallyard.operators.packs import nested_pack_explosion, pack_families
from tallyard.queries import reports
from tallyard.sources.scratch import Scratch
from tests.building import catalog_item, make_pack, transfer
from tests.comparing import assert_same_rows, expected, rows

LENGTH = 300


class CountingScratch(Scratch):
    n_tables = 0

    def new_path(self, label: str) -> str:
        self.n_tables += 1
        return super().new_path(label)


@pytest.fixture(scope="module")
def long_dir(make_dir) -> str:
    """Write long chains that terminate, reference a missing parent or lead into a long cycle."""
    packs = [make_pack(f"chain {n}", [(f"chain {n + 1}", 1)]) for n in range(LENGTH)]
    packs += [
        make_pack(f"ring {n}", [(f"ring {(n + 1) % 64}", 2), ("leaf", 1)])
        for n in range(70)
    ]
    docs = [transfer(n, "C", tsf_parent_no=n - 1 or None) for n in range(1, LENGTH)]
    docs += [transfer(n, "C", tsf_parent_no=n + 1) for n in range(1000, 1065)]
    docs += [
        transfer(2000 + n, "C", tsf_parent_no=2000 + (n + 1) % 64) for n in range(70)
    ]
    return make_dir(item_catalog=packs, transfer_docs=docs)


@pytest.mark.parametrize(
    ("operator", "table", "tables_per_halving"),
    [
        (nested_pack_explosion, "item_catalog", 2),
        (transfer_chain_roots, "transfer_headers", 1),
        (pack_families, "item_catalog", 3),
    ],
)
def test_long_chains_converge_in_logarithmic_iterations(
    spark, long_dir, operator, table, tables_per_halving
):
    with CountingScratch(spark) as scratch:
        result_df: DataFrame = operator(Tables(spark, long_dir)[table], scratch)
        assert_same_rows(result_df.toArrow(), expected(long_dir, operator.__name__))
    assert scratch.n_tables <= tables_per_halving * (math.log2(LENGTH) + 3)


def test_branching_dag_and_separate_cycle_converge_in_logarithmic_iterations(
    spark, make_dir
):
    dag_packs = [
        make_pack(f"{prefix}{n}", [(f"a{n + 1}", 1), (f"b{n + 1}", 1)])
        for n in range(70)
        for prefix in "ab"
    ]
    input_dir = make_dir(item_catalog=[*dag_packs, make_pack("self", [("self", 2)])])
    catalog_df = Tables(spark, input_dir)["item_catalog"]
    with CountingScratch(spark) as scratch:
        actual = rows(nested_pack_explosion(catalog_df, scratch))
    expected_dag_rows = [
        (f"{pack_prefix}{n}", f"{leaf_prefix}70", 2.0 ** (69 - n), 70 - n, False)
        for n in range(70)
        for pack_prefix, leaf_prefix in ("aa", "ab", "ba", "bb")
    ]
    assert actual == [*sorted(expected_dag_rows), ("self", None, None, None, True)]
    assert scratch.n_tables <= 2 * (math.log2(70) + 3)


def test_pack_explosion_distinguishes_high_fan_out_from_dense_cycles(spark, make_dir):
    inner_packs = [make_pack(f"inner {n}", [("core", 1)]) for n in range(40)]
    outer_packs = [
        make_pack("wide", [(p["item"], 1) for p in inner_packs]),
        make_pack("outer", [("wide", 2)]),
    ]
    cyclic_packs = [
        make_pack(f"knot {n}", [(f"knot {m}", 1) for m in range(40)]) for n in range(40)
    ]
    input_dir = make_dir(
        item_catalog=[
            *inner_packs,
            *outer_packs,
            *cyclic_packs,
            make_pack("core", [("nut", 1)]),
        ]
    )
    result_df = reports.nested_pack_explosion(spark, input_dir)
    assert rows(result_df.filter("pack_no = 'outer'")) == [
        ("outer", "nut", 80, 4, False)
    ]
    assert rows(result_df.filter("cyclic"), "pack_no") == sorted(
        (p["item"],) for p in cyclic_packs
    )


def test_pack_explosion_sums_quantities_across_paths_and_flags_cycles(spark, make_dir):
    catalog = [
        make_pack(
            "crate", [("box", 2), ("bag", 3), ("nut", 1), ("nut", 1), ("nut", 5)]
        ),
        make_pack("box", [("bag", 2), ("hollow", 1), (None, 4), ("nut", None)]),
        make_pack("bag", [("nut", 10)]),
        make_pack("hollow", []),
        make_pack("selfish", [("selfish", 1)]),
        make_pack("tainted", [("selfish", 1), ("bag", 1)]),
    ]
    assert rows(
        reports.nested_pack_explosion(spark, make_dir(item_catalog=catalog))
    ) == [
        ("bag", "nut", 10, 1, False),
        ("box", "hollow", 1, 1, False),
        ("box", "nut", 20, 2, False),
        ("crate", "hollow", 2, 2, False),
        ("crate", "nut", 2 * 2 * 10 + 3 * 10 + 1 + 5, 3, False),
        ("selfish", None, None, None, True),
        ("tainted", None, None, None, True),
    ]


def test_pack_families_connect_items_regardless_of_pack_type(spark, make_dir):
    catalog = [
        make_pack("c", [("b", None)], pack_type="V"),
        make_pack("d", [("b", 1), ("a", 1)], pack_type=None),
        make_pack("e", [("e", 1)]),
        catalog_item("f"),
    ]
    assert rows(reports.pack_families(spark, make_dir(item_catalog=catalog))) == [
        *[(item, "a", 4) for item in "abcd"],
        ("e", "e", 1),
        ("f", "f", 1),
    ]
