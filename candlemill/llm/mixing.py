"""Mix sources to target weights using pivotal dependent rounding.

Every document in a source has the same fractional expected number of copies. Rounding each one
independently would miss the source's target by the accumulated sampling error. The pivotal method
(Deville and Tillé, 1998) instead randomly redistributes the fractional parts of two documents
until one is an integer, preserving their total word count and each one's expected copies. Each
node of the reduction tree passes at most one unrounded document to its parent.
"""

import math
from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import first_match
from candlemill.llm.corpus import (
    WORD,
    deduplicate_by_key,
    doc_id,
    document_key,
    unwrap,
    text_or_empty,
)
from candlemill.operators.blocks import Blocks, running_sum
from candlemill.operators.skew import get_block_rows, lookup_join, salted_join
from candlemill.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = [
        (F.col("source").eqNullSafe(name), float(value))
        for name, value in weights.items()
    ]
    weight = first_match([*cases, (F.lit(True), default_weight)])
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"all": F.lit(0), "unnamed": F.isnull("source")})
        blocks = Blocks.plan(keyed, ["all"], ["unnamed", "source"])
        numbered = blocks.accumulate(blocks.assign(keyed), number=running_sum(F.lit(1)))
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    most_copies: int = 1,
    fan_in: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    Sizes are word counts. A budget of ``volume`` times the corpus size is split across sources by
    weight. Each target is capped at ``most_copies`` times the source's size, and the excess is
    redistributed to the other sources. Each source ends up within half a document of its target.

    Returns ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``
    per row. Null is treated as its own source. Null and empty texts have size 0 and are never
    sampled, and long texts are not truncated. Duplicate rows are counted separately. The result is
    deterministic for the same rows and seed. Other columns are ignored. Empty input produces empty
    output.
    """
    doc_sizes = docs.select(
        document_key("source"),
        doc_id(),
        F.col("source").cast("string"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
    )
    units = materialize(_group_duplicates(doc_sizes))
    sources = materialize(
        units.groupBy("group", "source").agg(
            F.sum(F.col("size") * F.col("rows")).alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("nodes"),
        )
    )
    targets = _with_targets(materialize(weights(sources)), volume, most_copies)
    expected_copies = F.when(
        F.col("size") > 0, F.expr("rows * (target / source_size)")
    ).otherwise(0.0)
    seeded_hash = F.xxhash64(F.lit(seed), "key", "bundle")
    leaves = lookup_join(
        units, targets.drop("source", "weight"), ["group"]
    ).withColumns(
        {
            "copies": expected_copies,
            "node": F.pmod(seeded_hash, "nodes"),
            "draw": F.shiftrightunsigned(F.xxhash64(seeded_hash), 11) / 2.0**53,
        }
    )
    rounded = _reduce_tree(leaves, sources.agg(F.max("nodes")).first()[0] or 1, fan_in)
    return rounded.withColumn(
        "repeat", F.expr("explode(sequence(0, rows - 1))")
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        F.expr("CAST((CAST(copies AS bigint) + repeat) DIV rows AS int)").alias(
            "copies"
        ),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to the copy counts from :func:`plan_mix`."""
    selected = materialize(plan.where("copies > 0").select("key", "copies"))
    joined = salted_join(selected, deduplicate_by_key(docs, "source"), ["key"])
    return unwrap(joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))))


def _group_duplicates(doc_sizes: DataFrame) -> DataFrame:
    """Count identical rows in bundles of bounded size. ``group`` is a non-null source key."""
    max_rows = get_block_rows(doc_sizes.sparkSession)
    return (
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .selectExpr("*", f"explode(sequence(0, count - 1, {max_rows})) AS bundle")
        .selectExpr(
            *doc_sizes.columns,
            "bundle",
            f"least(count - bundle, {max_rows}) AS rows",
            "coalesce(concat('=', source), '') AS group",
        )
    )


def _with_targets(sources: DataFrame, volume: float, most_copies: int) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no new source hits its cap."""
    weight = F.col("weight")
    size = F.col("source_size")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = scale * weight >= most_copies * size
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(scale * weight, most_copies * size)
            )
        next_scale = (volume * total_size - most_copies * capped_size) / uncapped_weight
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def _reduce_tree(pending: DataFrame, max_nodes: int, fan_in: int) -> DataFrame:
    rounded_dfs = []
    while True:
        level = pending.groupBy("group", "node").applyInArrow(
            _round_node, pending.schema
        )
        if max_nodes == 1:
            return reduce(DataFrame.unionByName, rounded_dfs, level)
        level = materialize(level)
        rounded_dfs.append(level.where("copies = floor(copies)"))
        pending = level.where("copies != floor(copies)").withColumns(
            {
                "node": F.expr(f"node DIV {fan_in}"),
                "nodes": F.ceil(F.col("nodes") / fan_in),
                "draw": F.shiftrightunsigned(F.xxhash64("draw"), 11) / 2.0**53,
            }
        )
        max_nodes = math.ceil(max_nodes / fan_in)


def _round_node(node: pa.Table) -> pa.Table:
    """Round a node's documents longest first, so the one left for the root to round is short."""
    node = node.sort_by(
        [("size", "descending"), ("key", "ascending"), ("bundle", "ascending")]
    )
    copies = pivotal_round(
        *(node[name].to_numpy() for name in ("copies", "size", "draw"))
    )
    if node["nodes"][0].as_py() == 1:
        copies = np.round(copies)
    return node.set_column(node.schema.get_field_index("copies"), "copies", [copies])


def pivotal_round(
    values: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round all but at most one value, preserving each expectation and ``values @ sizes``."""
    floors = np.floor(values)
    mass = ((values - floors) * sizes).tolist()
    size = sizes.tolist()
    draw = draws.tolist()
    pivot = None
    for other in np.flatnonzero(mass).tolist():
        if pivot is None:
            pivot = other
            continue
        total_mass = mass[pivot] + mass[other]
        gain = min(total_mass, size[pivot]) - mass[pivot]
        loss = min(total_mass, size[other]) - mass[other]
        winner, loser = (
            (pivot, other) if draw[other] * (gain + loss) < loss else (other, pivot)
        )
        mass[winner] = min(total_mass, size[winner])
        mass[loser] = total_mass - mass[winner]
        pivot = next((i for i in (winner, loser) if 0 < mass[i] < size[i]), None)
    return floors + np.minimum(1, np.array(mass) / np.maximum(sizes, 1))
