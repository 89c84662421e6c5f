"""Synthetic low-cardinality filings with frequent nulls, blanks, ties, duplicates and boundary values."""

from __future__ import annotations

import random
from typing import Any

from tallyhouse.schemas import FILING_FIELDS, MONEY_FIELDS
from tests.support import at, read_stored_rows

FILERS = ["01", "01", "01", "02", "03", "04", "1", "01 ", "", "É", None]
NAMES = [
    "Ann",
    " ann ",
    "ANN",
    "Zoé",
    "Bo",
    "",
    " ",
    None,
    "pac 01",
    "PAC 02",
    "Pac 03",
    "pac 04",
    "old 01",
    "Shared",
]
DATES = [
    "20140101",
    "20140101",
    "20140108",
    "20140130",
    "20140131",
    "20140401",
    "20140402",
    "20140230",
    "1/1/14",
    "",
    None,
]
AMOUNTS = [None, None, 0, -50, 50, 50, "50.01", 250, "250.01", 7, 9, "99999999999.99"]
CHOICES = {
    "year": ["2012", "2013", "2014", "2014", "2014"],
    "period": ["1", "3", "3", "7", "10", "10", "03"],
    "filerid": FILERS,
    "eyear": ["2014", None],
    "cycle": ["3", "99", None],
    "section": ["IA", "IB", "IB", "IC", "ID", "IIF", "ib", None],
    "zipcode": ["01234", "01234", "01234-5678", "0123", "", None],
    "state": ["XH", " xh", "XA", "", None],
    "party": ["AMB", "SLT", " amb", "", None],
    "office": ["EXE", "EXE", "exe", "", None],
    "district": ["1", "", None],
    "terminate": ["N", "N", "Y", "y", None],
    "ename": ["Firm", "firm ", "Firm", "retired", "", None],
    **dict.fromkeys(("contributor", "expname", "dbtname"), NAMES),
}
SIZES = {"filer": 90, "contrib": 1_500, "receipt": 25, "expense": 500, "debt": 120}


def _make_random_record(filing_type: str, rng: random.Random) -> dict[str, Any]:
    def get_choices(field: str) -> list:
        return (
            AMOUNTS
            if field in MONEY_FIELDS[filing_type]
            else DATES if "date" in field else CHOICES.get(field, [None, ""])
        )

    record = {
        field: rng.choice(get_choices(field))
        for field in ("year", "period", *FILING_FIELDS[filing_type])
    }
    if filing_type == "filer":
        filer_label = (record["filerid"] or "").replace(" ", "x")
        record["filername"] = rng.choice(
            [f"PAC {filer_label}", f" Old {filer_label}", "Shared", "", None]
        )
        record["phone"] = rng.choice(
            [f"(555) 000-000{len(filer_label)}", "555", None, None]
        )
    return record


def odd_tables(source_dir: str, seed: int = 0) -> dict[str, list[dict[str, Any]]]:
    """Generate the five filing tables with edge-case rows, reusing the files and code lists in ``source_dir``."""
    rng = random.Random(seed)
    tables = {
        name: read_stored_rows(source_dir, name)
        for name in ("export_files", "filing_fragments", "summary_docs", "code_lists")
    }
    for filing_type, size in SIZES.items():
        records = [_make_random_record(filing_type, rng) for _ in range(size)]
        records += rng.choices(records, k=size // 4)
        tables[filing_type] = [
            {**record, "landed_at": at(rng.choice([0, 24, 25, 48, 4_344, 9_000]))}
            for record in records
        ]
    return tables
