"""Tests for the cover-page rollup and its incremental refresh, using hand-computed expected values."""

from __future__ import annotations

import pytest
from tallyhouse.plans.refresh import BalanceStore
from tests.support import to_multiset, get_data_file_mtimes, rows, table


def test_refresh_rewrites_only_periods_with_new_rows(spark, tmp_path):
    def build_filings(*expenses: tuple):
        return {
            "filer": table(
                spark, "filer", "period beginning", ("1", 10), ("2", 20), ("3", 30)
            ),
            "contrib": table(spark, "contrib", "period", *"123"),
            "receipt": table(spark, "receipt", "period", *"123"),
            "expense": table(
                spark, "expense", "period expamt", ("1", 1), ("2", None), *expenses
            ),
        }

    store = BalanceStore(spark, str(tmp_path))
    store.refresh(build_filings())
    mtimes_before = get_data_file_mtimes(tmp_path)
    updated_filings = build_filings(("2", 2), ("3", 3))
    assert rows(
        store.refresh(updated_filings), "period change old_balance new_balance"
    ) == to_multiset([("2", "restated", None, 18), ("3", "added", None, 27)])
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert not any(
        "period=1" in path for path in mtimes_after.keys() - mtimes_before.keys()
    )

    assert store.refresh(updated_filings).isEmpty()
    assert get_data_file_mtimes(tmp_path) == mtimes_after
    assert rows(store.read(), "period balance") == to_multiset(
        [("1", 9), ("2", 18), ("3", 27)]
    )
