"""Tests that trade flows are deduplicated and paired in a single shuffle."""

from itertools import product

import pytest

from quayside.cleaning import trade
from quayside.operators.rows import dedup_first
from quayside.sources.tables import ROW_NO, TRADE, load
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    measure_shuffle,
    write_tables,
)


def reports(*key_values):
    numbered_keys = enumerate(product(*key_values), start=1)
    return [
        dict(zip(TRADE.key, key), trade_value_usd=float(i)) for i, key in numbered_keys
    ]


def test_clean_shuffles_one_row_per_country_pair(spark, tmp_path):
    flows = reports(
        trade.YEARS, ["A"], [f"P{i}" for i in range(100)], ["Export", "Import"] * 2
    )
    data_dir = write_tables(tmp_path, trade_flows=flows)
    cleaned_df = trade.clean(load(spark, data_dir, TRADE), drop_missing=False)
    assert measure_shuffle(cleaned_df)[0] == 100
    assert_same_rows(cleaned_df, run_reference_sql(data_dir, "clean_trade"))


@pytest.mark.parametrize("years", [range(2010, 2025), (2023, 2023), ()])
def test_deduplication_keeps_first_report_for_any_year_and_flow(spark, tmp_path, years):
    flow_types = ["Export", "Import", "Re-export", None] * 2
    flows = reports([None, *range(2010, 2025)], ["A", None], ["B", None], flow_types)
    raw_df = load(spark, write_tables(tmp_path, trade_flows=flows), TRADE).repartition(
        3
    )
    assert_same_rows(
        trade.deduplicate_reports(raw_df, years),
        collect_dicts(dedup_first(raw_df, TRADE.key, ROW_NO)),
    )
