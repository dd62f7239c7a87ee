"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galley.session import create_literal_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ri mo su te na lo pi".split(),
    "gr": "gru ßen öl trup ber zig wäl dch".split(),
    "ël": "ël eau qui vé fon çai jou ème".split(),
}

# Null, empty, blank, single-character, non-alphabetic and non-ASCII texts, plus very long ones with and without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "12 + 3",
    "\0",
    "İß😀\xa0漢字▁",
    "Kari mosu\n" * 120_000,
    "ka" * 20_000,
]

# Names that can collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "id row key site lot page lines kept listed count rank point arc serial stratum draw fingerprint root verdict "
    "language label score _part _slice odd.name"
).split()


def generate_text(seed: int, num_words: int = 60, language: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "ka",
    source: str | None = "a.example",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMAS[name])


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return table(
        spark, "documents", (make_document(*entry) for entry in enumerate(texts))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select(
        "*", *(create_map(lit(name), lit(1)).alias(name) for name in extra_columns)
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    collected_rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(
        collected_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_on_texts(spark: SparkSession, texts, column_fn) -> list:
    """Evaluate `column_fn("text")` on each text and return the results in input order."""
    result = (
        documents(spark, texts)
        .select("doc_id", column_fn("text").alias("value"))
        .toArrow()
    )
    return result.sort_by("doc_id")["value"].to_pylist()


def write_data_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables to `data_dir` as Parquet, along with empty tables for the remaining schemas."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def reference_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return [find(node) for node in range(num_nodes)]
