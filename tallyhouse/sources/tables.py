"""Read Parquet tables from an archive folder and write job output tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.schemas import FILING_TYPES, TABLE_SCHEMAS
from tallyhouse.sources import storage

# Filing DataFrames keyed by filing type.
Filings = Mapping[str, DataFrame]

# By default, a file stream ignores files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an archive table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several archive tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_filings(
    spark: SparkSession, data_dir: str, filing_types: Iterable[str] = FILING_TYPES
) -> Filings:
    """Read the archive's filing tables, keyed by filing type."""
    return {
        filing_type: read_table(spark, data_dir, filing_type)
        for filing_type in filing_types
    }


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a document table and distribute it across cores with :func:`ensure_parallelism`."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores. Use when processing costs far more than reading."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an archive table as a stream, including existing files and those added to its folder later."""
    folder, _, table = table_path(data_dir, name).rpartition("/")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # The streaming file source rejects a single file path, but accepts a glob that matches one file.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(
        f"{storage.escape_glob(folder)}/{{{table}}}"
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that writes one file per small partition and splits large partitions across tasks."""
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def publish_table(
    df: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``out_dir``, overwriting any existing data, and read it back."""
    folder = f"{out_dir}/{name}"
    partitioned_writer(df, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
