"""The quarantine table, where jobs store inputs that they cannot read.

A file's text is its ``body`` values ordered by ``position``; only files that were split across tasks have several rows.
If the content is not valid in the expected encoding, ``undecodable`` holds the raw bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, LongType, StringType

from tallyhouse.schemas import record
from tallyhouse.scratch import stage
from tallyhouse.sources import storage
from tallyhouse.sources.tables import empty_table, publish_table

_SCHEMA = record(
    "source",
    "file_path",
    "reason",
    position=LongType(),
    body=StringType(),
    undecodable=BinaryType(),
)


def quarantine(
    rejected: DataFrame, out_dir: str, source: str, judged: DataFrame | None = None
) -> None:
    """Store one source's rejected inputs, which must have at least ``file_path``, ``reason`` and ``body``.

    Overwrites the source's partition. If ``judged`` is given, only existing rows for the files it lists are replaced.
    """
    quarantined = rejected.to(_SCHEMA[1:]).fillna({"position": 0})
    if judged is not None and storage.exists(
        rejected.sparkSession, f"{out_dir}/quarantine/source={source}"
    ):
        existing = (
            read_quarantine(rejected.sparkSession, out_dir)
            .filter(col("source") == source)
            .drop("source")
        )
        quarantined = quarantined.unionByName(
            stage(existing.join(judged.select("file_path"), "file_path", "left_anti"))
        )
    publish_table(quarantined, f"{out_dir}/quarantine", f"source={source}")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all inputs quarantined by the jobs that write to ``out_dir``."""
    folder = f"{out_dir}/quarantine"
    if not storage.exists(spark, folder):
        return empty_table(spark, _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(folder).select(*_SCHEMA.names)
