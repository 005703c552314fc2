"""Helpers for building small test corpora. All texts here, including the malformed ones, are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkrisk.frames import create_local_dataframe
from sparkrisk.llm.tables import SCHEMAS
from sparkrisk.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "Two Words",
    "12 345 !?",
    "no\u00a0break\u2003space and\x1cseparator\x85 nul\x00byte",
    "ÉCOLE École e\u0301cole İstanbul ΟΔΟΣ straße",
    "日本語のテキスト 🙂🙂 👩‍👩‍👧",
    "it's they'RE we'll 's ''d\n'm  \n\n x   ",
    "before<|endoftext|> after <|endoftext|><|startoftext|><|endoftext",
]


def generate_text(rng: Random, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence[int | None] = ()
) -> DataFrame:
    """Create a documents DataFrame from the texts, using their indices as IDs by default."""
    return create_local_dataframe(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a column whose name needs escaping, and a non-comparable map column."""
    columns = {name: lit("mine") for name in (*names, "a.b `c")}
    return df.withColumns({**columns, "extras": create_map(lit("k"), lit(1))})


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))
