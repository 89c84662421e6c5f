"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import CORPUS_SCHEMAS
from tallyhouse.llm.queries import TOKENIZER
from tallyhouse.llm.tokenizing import resolve_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key key_ findings score spans fingerprint component bucket cell tile origin start end length piece ids row count "
    "node kept winners token name section place tokens system target draw term part mask digest position tree block "
    "leaf presented group_size order good _tie _range"
).split()


def _arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in records],
        arrow_schema,
    )


def create_typed_df(
    spark: SparkSession, schema: str, records: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from records and a DDL schema string."""
    return spark.createDataFrame(_arrow_table(schema, records))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given corpus tables to Parquet with conflicting columns added, and return their directory."""
    for name, records in tables.items():
        table = _arrow_table(CORPUS_SCHEMAS[name], records)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["mine"] * table.num_rows, pa.string())
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_typed_df(spark, "doc_id long, text string", records)
    )


def prose(seed: int, words: int) -> str:
    """Generate deterministic text that mixes a few common stop words with mostly rare nonsense words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne pu ra so ti vé zu ben dor fil gam".split()
    stop_words = "the of and to in a is that".split()
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with null, empty, blank, unusual or very long text, and null, negative or duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "x"),
        (
            904,
            "Zoé İ ẞ 漢字 🙂\u00a0\u2003 \x00 it's  12 <|endoftext|>\n\n<|endoftext|> end ",
        ),
        (905, prose(905, 30_000)),
        (906, "q" * 5_000),
        (907, prose(907, 90)),
        (907, prose(907, 90)),
        (908, prose(908, 80)),
        (908, prose(909, 80)),
        (None, prose(910, 70)),
        (-5, prose(911, 60)),
    ]


@cache
def tokenizer(name: str = TOKENIZER) -> Tokenizer:
    """Load a tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    """Return reference token IDs by encoding the full text with the ``tokenizers`` library."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
