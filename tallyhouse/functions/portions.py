"""Apply a Python function to a column of documents in small chunks.

Spark sends thousands of rows to Python per batch. As Python objects, the rows and their results use many times the
memory of the Arrow batch, so only one small chunk is converted at a time and its results are yielded immediately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_MAX_CHUNK_BYTES = 256 * 2**10


def map_documents(
    documents: Column | str, function: Callable[[Any], Any], return_type: pa.DataType
) -> Column:
    """Apply ``function`` to each string or binary value, including nulls."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy())
                // _MAX_CHUNK_BYTES
            )
            for start, end in pairwise(
                np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
            ):
                yield pa.array(
                    [function(document) for document in batch[start:end].to_pylist()],
                    return_type,
                )

    return arrow_udf(map_chunks, from_arrow_type(return_type))(documents)
