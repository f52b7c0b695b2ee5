"""Exact top-k search by integer inner product.

Vectors are hash-partitioned into shards of bounded size, each indexed once. Every query block is
searched against every shard and the results are merged, with each task shuffling at most ``k``
candidates per query. Nothing is broadcast, so both inputs can be arbitrarily large. A query block
is about the same size in bytes as a shard index, which minimizes data replication.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.functions.columns import with_columns_no_pushdown
from candlemill.llm.arrays import list_offsets, pack_arrays, unpack_arrays
from candlemill.llm.impact_index import ImpactIndex, downcast_integers
from candlemill.operators.skew import get_shuffle_partitions
from candlemill.session import write_scratch

# Every double of at least this magnitude is an integer.
_FLOAT_INTEGER_THRESHOLD = 2.0**52
_CANDIDATE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["row", "query_id", "vec_id", "score"], pa.int64()),
        "order": pa.binary(),
    }
)


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    The integers are stored as doubles to avoid overflow. Rows are dropped if the id or vector is
    null, or if any scaled component is null or non-finite. Zero and empty vectors are kept.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    floored = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < _FLOAT_INTEGER_THRESHOLD, F.floor(x)).otherwise(x),
    )
    vector = F.when(F.forall(scaled, lambda x: F.abs(x) < math.inf), floored)
    projected = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return (
        with_columns_no_pushdown(projected, vector=vector)
        .select("vec_id", "vector")
        .dropna()
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_components: int = 1 << 19,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` vectors per query row as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by :func:`quantise`. Vectors with the query's own id
    are excluded, other duplicate rows count separately, and ties go to the smaller id. Shorter
    vectors are zero-padded. Ranks are exact at any magnitude, but a score that overflows a long is
    null. Other columns are ignored. ``shard_components`` and ``block_components`` set the shard
    and block sizes and do not affect the result.
    """
    sharded_vectors, n_shards = _hash_partition(vectors, "shard", shard_components)
    blocked_queries, n_blocks = _hash_partition(queries, "block", block_components)
    shards = sharded_vectors.groupBy("shard").applyInArrow(
        _index_shard, "shard bigint, index binary"
    )
    blocks = blocked_queries.groupBy("block").applyInArrow(
        _pack_query_block, "block bigint, queries binary"
    )

    def replicate_and_group(df: DataFrame, replica_col: str, n_replicas: int):
        replicated = write_scratch(df, "search").withColumn(
            replica_col, F.expr(f"explode(sequence(0L, {n_replicas - 1}L))")
        )
        # Fix the partition count, or AQE would coalesce these small but compute-heavy partitions.
        repartitioned = replicated.repartition(
            get_shuffle_partitions(df.sparkSession), "shard", "block"
        )
        return repartitioned.groupBy("shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if len(shard) and len(block):
            index = ImpactIndex(*unpack_arrays(shard["index"][0]))
            for row_id, query_id, query in zip(*unpack_arrays(block["queries"][0])):
                hits = index.search(query, k, query_id)
                for vec_id, score in zip(hits.ids, hits.scores.tolist()):
                    long_score = score if -(2**63) <= score < 2**63 else None
                    results.append(
                        (row_id, query_id, vec_id, long_score, _encode_sort_key(score))
                    )
        return pa.Table.from_struct_array(
            pa.array(results, pa.struct(_CANDIDATE_SCHEMA))
        )

    candidates = (
        replicate_and_group(shards, "block", n_blocks)
        .cogroup(replicate_and_group(blocks, "shard", n_shards))
        .applyInArrow(search_shard, from_arrow_schema(_CANDIDATE_SCHEMA))
    )
    rank_window = Window.partitionBy("row").orderBy(F.desc("order"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _hash_partition(
    vectors: DataFrame, partition_col: str, target_components: int
) -> tuple[DataFrame, int]:
    """Assign row ids and hash them into partitions of about ``target_components`` components."""
    numbered = vectors.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "vector"
    )
    staged = write_scratch(numbered.withColumn("width", F.size("vector")), "vectors")
    total_components = staged.agg(F.sum(F.greatest("width", F.lit(1)))).first()[0] or 1
    n_partitions = math.ceil(total_components / target_components)
    return (
        staged.withColumn(
            partition_col, F.pmod(F.xxhash64("row"), F.lit(n_partitions))
        ),
        n_partitions,
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    widths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(widths), widths.max()))
    matrix[np.arange(widths.max()) < widths[:, None]] = vectors.flatten()
    return downcast_integers(matrix)


def _encode_sort_key(value: int) -> bytes:
    """Encode an integer of any size as order-preserving bytes: signed length, then value."""
    length = value.bit_length() // 8 + 1
    prefix = 2**15 + (length if value >= 0 else -length)
    return prefix.to_bytes(2) + value.to_bytes(length, signed=True)


def _index_shard(rows: pa.Table) -> pa.Table:
    index = ImpactIndex.build(rows["vec_id"].to_numpy(), _to_matrix(rows))
    return pa.table({"shard": rows["shard"][:1], "index": [pack_arrays(*index)]})


def _pack_query_block(rows: pa.Table) -> pa.Table:
    queries = pack_arrays(
        rows["row"].to_numpy(), rows["vec_id"].to_numpy(), _to_matrix(rows)
    )
    return pa.table({"block": rows["block"][:1], "queries": [queries]})
