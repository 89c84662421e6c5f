"""Store many JSON documents in a small number of files.

One file per filer would create billions of small files, and a single filer's document may be too large for one task.
Each document is therefore stored as ordered text slices, one per line of a JSON Lines file:
``{"name":"0001234","part":0,"last":true,"text":"[...]"}``. Concatenating the slices for a name rebuilds the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StringType

from tallyhouse.functions import paths
from tallyhouse.functions.decoding import BAD_ENCODING, column_or_default, undecodable
from tallyhouse.operators.partitions import in_partitions
from tallyhouse.schemas import record
from tallyhouse.sources import storage
from tallyhouse.sources.tables import partitioned_writer
from tallyhouse.sources.versioned import PartitionedTable

BAD_JSON = "bad_json"


class DocumentFolder(PartitionedTable):
    """A table of documents keyed by the partition columns and ``name``."""

    file_format = "json"
    read_options = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str]
    ) -> None:
        schema = record(
            *partition_by,
            "name",
            part=LongType(),
            last=BooleanType(),
            text=StringType(),
        )
        super().__init__(spark, folder, schema, partition_by)
        self.key = (*partition_by, "name")

    def replace(self, slices: DataFrame) -> None:
        """Overwrite the whole table with ``slices``, removing existing documents even in partitions with no new data."""
        self._refuse_foreign_files()
        initial_df = slices.select(lit(0).alias("version"), *self.schema.names)
        writer = partitioned_writer(initial_df, ["version", *self.partition_by]).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").json(self.folder)
        storage.touch(self.spark, self.folder, ["version=0/_SUCCESS"])

    def replace_partitions(self, df: DataFrame) -> None:
        self._refuse_foreign_files()
        super().replace_partitions(df)

    def _refuse_foreign_files(self) -> None:
        if any(
            "=" not in name for name in storage.glob(self.spark, self.folder, "[^_.]*")
        ):
            raise FileExistsError(
                f"{self.folder} holds other files. Pack loose documents into a new folder first."
            )

    def text_of(self, *key: str) -> Iterator[str]:
        """Lazily iterate over one document's text slices in order. Concatenate them to get the full file."""
        slices = self.read().filter(in_partitions(self.key, [key])).orderBy("part")
        return (row.text for row in slices.toLocalIterator())

    def files(self) -> DataFrame:
        """Return each slice's ``file_path``, ``position`` and ``body``, formatted by :func:`slice_as_json_array`."""
        path_segments = [F.replace(column, lit("/"), lit("%2F")) for column in self.key]
        file_path = concat(concat_ws("/", *path_segments), lit(".json")).alias(
            "file_path"
        )
        body = slice_as_json_array(col("text"), col("part"), col("last")).alias("body")
        return self.read().select(
            *self.key, file_path, col("part").alias("position"), body
        )


def slice_as_json_array(text: Column, part: Column, is_last: Column) -> Column:
    """Convert an array slice, split before a comma, to a standalone JSON array. Whole documents are unchanged."""
    with_open_bracket = when(part == 0, text).otherwise(
        concat(lit("["), substr(text, lit(2)))
    )
    return when(is_last, with_open_bracket).otherwise(
        concat(with_open_bracket, lit("]"))
    )


def rows_as_documents(df: DataFrame, name: Column, text: Column) -> DataFrame:
    """Convert each row to a single-slice document."""
    return df.withColumns(
        {"name": name, "part": lit(0).cast("long"), "last": lit(True), "text": text}
    )


def files_as_documents(files: DataFrame) -> DataFrame:
    """Convert ``<name>.json`` files or their slices to documents, keeping the text verbatim even if it is malformed."""
    name = regexp_replace(paths.file_name("file_path"), r"\.json\z", "")
    is_last = column_or_default(files, "last", lit(True))
    return files.withColumns(
        {"name": name, "part": position(files), "last": is_last, "text": col("body")}
    )


def position(files: DataFrame) -> Column:
    """Return the ``position`` column, defaulting to 0 for unsplit files."""
    return column_or_default(files, "position", lit(0).cast("long"))


def damage(files: DataFrame) -> Column:
    """Return any file-level error that applies regardless of this ``body``, such as bad encoding or another bad slice."""
    existing_error = column_or_default(files, "damage", lit(None).cast("string"))
    return coalesce(existing_error, when(undecodable(files).isNotNull(), BAD_ENCODING))


def valid_body(files: DataFrame) -> Column:
    """Return ``body``, or null if :func:`damage` reports an error for the file."""
    return when(damage(files).isNull(), col("body"))


def unreadable(files: DataFrame) -> DataFrame:
    """Format unreadable JSON files as quarantine rows."""
    reason = coalesce(damage(files), lit(BAD_JSON)).alias("reason")
    return files.select(
        "file_path", reason, "body", position(files), undecodable(files)
    )
