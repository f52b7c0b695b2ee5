"""Bin-pack document pieces into training sequences with an island-model genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, so each shard has the same length
distribution as the corpus and packing it independently wastes less than one sequence. Each shard
is searched by several islands in separate groups. After each epoch, a shuffle migrates each
island's best packing to the next island. The search uses only lengths; the remaining columns are
joined back at the end.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.corpus import unwrap
from candlemill.llm.genetic import Island
from candlemill.session import materialize, write_scratch

_POPULATION_SCHEMA = (
    "shard bigint, island bigint, lengths array<int>, packing array<int>, "
    "n_sequences bigint, evenness double"
)
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Tuning parameters for the genetic search.

    Attributes:
        shard_pieces: Average number of pieces per shard.
        islands: Number of populations per shard.
        population: Number of packings each island retains.
        epochs: Number of evolution rounds, with a migration between rounds.
        children: Crossovers per island and epoch; an island stops at a provably optimal packing.
        seed: Random seed.
    """

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    children: int = 40
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Every row is a separate piece, including duplicates. Raises ``ValueError`` unless every
    ``length`` is between 1 and ``capacity``. A shard never uses more sequences than best-fit
    decreasing would. Empty input produces empty output.
    """
    numbered = pieces.select(
        F.monotonically_increasing_id().alias("item"),
        F.col("length").cast("int"),
        F.struct("*").alias("row"),
    )
    stored = write_scratch(numbered, "pieces")
    n_pieces, n_valid = stored.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_shards = math.ceil(n_pieces / config.shard_pieces) or 1
    shards = materialize(
        stored.groupBy(F.pmod(F.xxhash64("item"), F.lit(n_shards)).alias("shard")).agg(
            F.sort_array(F.collect_list(F.struct("length", "item"))).alias("items")
        )
    )
    sequence_window = Window.partitionBy("shard", "packing").orderBy("items.item")
    assignments = (
        shards.join(_find_best_packings(shards, capacity, config), "shard")
        .select("shard", F.inline(F.arrays_zip("items", "packing")))
        .select(
            "items.item",
            (F.shiftleft("shard", _SEQUENCE_BITS) + F.col("packing")).alias(
                "sequence_id"
            ),
            (F.sum("items.length").over(sequence_window) - F.col("items.length")).alias(
                "offset"
            ),
        )
    )
    packed = stored.join(assignments.hint("shuffle_hash"), "item")
    return unwrap(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def _find_best_packings(
    shards: DataFrame, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    members = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
    )
    for epoch in range(config.epochs):
        run_epoch = _make_epoch_runner(capacity, config, epoch)
        members = members.groupBy("shard", "island").applyInArrow(
            run_epoch, _POPULATION_SCHEMA
        )
    best = F.min(F.struct("n_sequences", "evenness", "packing"))
    return members.groupBy("shard").agg(best["packing"].alias("packing"))


def _make_epoch_runner(capacity: int, config: GeneticSearchConfig, epoch: int):
    """Build a function that evolves one island for one epoch.

    Survivors stay on the island, and a copy of the best one migrates to the next island.
    """

    def run_epoch(members: pa.Table) -> pa.Table:
        shard = members["shard"][0].as_py()
        island_id = members["island"][0].as_py()
        lengths = members["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch:
            incoming = (row.values.to_numpy().astype(int) for row in members["packing"])
            population = sorted(incoming, key=np.ndarray.tobytes)
        else:
            population = island.found(config.population)
        survivors = island.evolve(population, config.population, config.children)
        packings = [*survivors, survivors[0]]
        n_sequences, evenness = zip(*map(island.cost, packings))
        return pa.table(
            {
                "shard": [shard] * len(packings),
                "island": [island_id] * len(survivors)
                + [(island_id + 1) % config.islands],
                "lengths": [lengths] * len(packings),
                "packing": [packing.astype(np.int32) for packing in packings],
                "n_sequences": n_sequences,
                "evenness": evenness,
            }
        )

    return run_epoch


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids`` and ``pieces`` with offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
