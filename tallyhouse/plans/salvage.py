"""Recover valid records from export files that failed file-level validation."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import row_amount
from tallyhouse.operators.relational import union_all
from tallyhouse.schemas import FILING_TYPES, PERIOD_KEY
from tallyhouse.scratch import stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import Delivery
from tallyhouse.sources.quarantine import quarantine
from tallyhouse.sources.tables import publish_table


def salvage_records(delivery: Delivery, out_dir: str) -> DataFrame:
    """Validate each record in the files rejected only for CSV errors. Records are not trimmed or repaired.

    Valid records overwrite the ``recovered/<type>`` tables. Invalid ones are quarantined under ``export_records`` with
    their raw text and position. Returns each record's ``verdict``, plus the filer and amount for recovered records.
    """
    validated_df = stage(delivery.judged_records())
    is_valid = col("reason").isNull()
    valid_delivery = Delivery(
        delivery.files, validated_df.filter(is_valid), delivery.export_format
    )
    invalid_df = validated_df.filter(~is_valid)

    def publish_recovered(filing_type: str) -> DataFrame:
        published_df = publish_table(
            valid_delivery.table(filing_type),
            f"{out_dir}/recovered",
            filing_type,
            PERIOD_KEY,
        )
        audit_columns = {
            "filing_type": lit(filing_type),
            "reason": lit("recovered"),
            "amount": row_amount(filing_type),
        }
        return published_df.withColumns(audit_columns)

    quarantine_df = invalid_df.withColumnsRenamed(
        {"record_no": "position", "record": "body"}
    )
    *recovered_dfs, _ = run_concurrently(
        validated_df.sparkSession,
        *(
            functools.partial(publish_recovered, filing_type)
            for filing_type in FILING_TYPES
        ),
        lambda: quarantine(quarantine_df, out_dir, "export_records"),
    )
    return union_all([*recovered_dfs, invalid_df]).select(
        "file_path",
        "record_no",
        "filing_type",
        *PERIOD_KEY,
        col("reason").alias("verdict"),
        "filerid",
        "amount",
    )
