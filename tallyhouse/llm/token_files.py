"""Read and write token ids as ORC files, one row per document, in ascending ``doc_id`` order.

ORC stores each stripe's ids as one run-length encoded integer stream. Stripes can be read in parallel. Each file,
stripe and row group has min/max statistics on document ids, and each row group also has a Bloom filter on them, so
fetching a few documents decodes only a few row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from tallyhouse.llm.batches import chunk_batches, lengths_to_offsets
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tokenizing import TOKEN_ID_DTYPE, CHUNK_BYTES, broadcast_encoder
from tallyhouse.scratch import stage

TOKEN_SCHEMA = "doc_id long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 32 << 20,
    row_group_size: int = 1_000,
    bloom_filter_fpp: float = 0.01,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to ``output_dir``, which must not exist.

    A null or empty text produces only the end id. Rows with a duplicate ``doc_id`` are all written, ordered by a hash
    of their text; null ids sort first. Other columns are ignored, and empty input produces a directory with no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, CHUNK_BYTES):
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            id_lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), ids.view("<i4")
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})

    # Sort before tokenizing, because sampling range boundaries evaluates the input twice. The last sort key lets
    # duplicate rows span partitions and, unlike a row's position, is stable across task retries.
    sort_keys = "doc_id", F.hash("text"), spark_partition_id()
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).orderBy(*sort_keys)
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": row_group_size,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_filter_fpp,
        # The writer buffers rows and checks stripe size by row count, and a single row can hold an entire book.
        "orc.row.batch.size": 128,
        "orc.rows.between.memory.checks": 128,
    }
    texts.mapInArrow(encode, TOKEN_SCHEMA).write.options(**orc_options).orc(output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id`` and ``ids``. Filters on ``doc_id`` are pushed down to the ORC indexes."""
    return spark.read.schema(TOKEN_SCHEMA).orc(input_dir)


def build_token_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the token files and return each document's global ``start`` offset, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian 32-bit integers. Files hold disjoint document ranges, so each offset
    is the running token count within its file plus the totals of all preceding files.
    """
    tokens = read_token_files(spark, input_dir).select(
        "*", "_metadata.file_name", "_metadata.file_block_start"
    )
    schema = "doc_id long, file_name string, file_block_start long, place long, n_tokens long, ids_crc32 long"
    doc_stats = stage(tokens.mapInArrow(_compute_token_stats, schema))

    preceding_rows = (Window.unboundedPreceding, -1)
    file_stats = doc_stats.groupBy("file_name").agg(
        F.max("doc_id").alias("last_id"), F.sum("n_tokens").alias("total")
    )
    file_offset = F.sum("total").over(
        Window.orderBy("last_id", "file_name").rowsBetween(*preceding_rows)
    )
    file_window = Window.partitionBy("file_name").orderBy("file_block_start", "place")
    offset_in_file = F.sum("n_tokens").over(file_window.rowsBetween(*preceding_rows))
    joined = doc_stats.join(
        file_stats.select("file_name", zeroifnull(file_offset).alias("file_start")),
        "file_name",
    )
    start = col("file_start") + zeroifnull(offset_in_file)
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def _compute_token_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_offset = 0
    for batch in batches:
        counts = batch["ids"].value_lengths().to_numpy().astype(np.int64)
        ids = batch["ids"].flatten().to_numpy().view(TOKEN_ID_DTYPE)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(lengths_to_offsets(counts).tolist())
        ]
        passthrough = {
            name: batch[name] for name in ("doc_id", "file_name", "file_block_start")
        }
        row_index = row_offset + np.arange(batch.num_rows)
        yield pa.record_batch(
            {
                **passthrough,
                "place": row_index,
                "n_tokens": counts,
                "ids_crc32": np.array(checksums, np.int64),
            }
        )
        row_offset += batch.num_rows
