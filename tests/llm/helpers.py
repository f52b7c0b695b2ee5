"""Test data builders and pure-Python reference implementations for the corpus tests."""

import random
from collections.abc import Callable, Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row key count size score features probability fingerprint node position rank a.b
""".split()


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame and add all conflicting columns. Rows may omit trailing values."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return spark.createDataFrame(arrow_table).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def sample(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_embedding_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'"
        )
        return pa.table(connection.sql(statement))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of ``n_words`` synthetic words from random syllables."""
    syllables = "ba de fi go hu ka le mi no pu ra se".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def brute_force_component_ids(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each index's connected component by checking all index pairs."""
    component_ids = [None] * len(ids)
    unvisited = set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = [
                candidate for candidate in unvisited if is_linked(node, candidate)
            ]
            unvisited.difference_update(neighbours)
            component += neighbours
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        for node in component:
            component_ids[node] = min_id
    return component_ids
