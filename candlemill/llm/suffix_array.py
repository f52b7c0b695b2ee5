"""Distributed suffix array construction and repeat detection over many symbol sequences.

Each suffix is a row with a ``position`` (increasing across the whole corpus), a ``sequence`` (the
start position of its sequence) and the number of symbols ``remaining`` in that sequence. Suffixes
with the same prefix so far form a bucket: ``rank`` is the bucket's start index in the array and
``size`` its number of suffixes. Splitting a bucket therefore changes no other rank, and suffixes
with a final rank can be dropped from later iterations (Dementiev et al., "Better External Memory
Suffix Array Construction", 2008).
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.blocks import Blocks, running_sum
from candlemill.operators.skew import (
    get_block_rows,
    salted_join,
    get_shuffle_partitions,
)
from candlemill.session import materialize

# A rank packs a partition id into its high bits and the offset within it into this many low bits.
_POSITION_BITS = 44
_MAX_PARTITIONS = 1 << (63 - _POSITION_BITS)
_END_SENTINEL = -1
_LEVELS_PER_CHECKPOINT = 4
_ROWS_PER_READ_TASK = 1 << 17


def with_symbol_ranks(symbols: DataFrame, *symbol_cols: str) -> DataFrame:
    """Assign each distinct symbol a ``rank``, reserving a range for its ``size`` occurrences.

    Symbols are hash-partitioned and ranked within each partition to avoid a global sort.
    """
    num_partitions = min(get_shuffle_partitions(symbols.sparkSession), _MAX_PARTITIONS)
    hashed = symbols.withColumn(
        "slab", F.pmod(F.xxhash64(*symbol_cols), F.lit(num_partitions))
    )
    offset = F.sum("size").over(
        Window.partitionBy("slab").orderBy(*symbol_cols)
    ) - F.col("size")
    return hashed.withColumn("rank", F.shiftleft("slab", _POSITION_BITS) + offset).drop(
        "slab"
    )


@dataclass(frozen=True)
class SuffixArray:
    """A distributed suffix array, built with :meth:`sort`.

    Attributes:
        suffixes: Every suffix with its final rank, shared only by identical suffixes, and
            ``depth``, the largest power-of-two prefix length at which it was still tied.
        levels: For each power-of-two prefix length, the ranks of the suffixes still tied.
        count: The number of suffixes.
    """

    suffixes: DataFrame
    levels: dict[int, DataFrame]
    count: int

    @classmethod
    def sort(cls, suffixes: DataFrame) -> "SuffixArray":
        """Sort suffixes by prefix doubling. The input must be ranked by its first symbol."""
        state = materialize(
            suffixes.withColumns({"open": F.lit(True), "depth": F.lit(0)})
        )
        resolved, levels, step = [state.limit(0)], {}, 1
        count, max_bucket_size = _get_sort_stats(state)
        total = count
        while max_bucket_size:
            levels[step] = state.where("open").select("position", "rank")
            state = _checkpoint_and_coalesce(
                _double_prefix_length(state, step, max_bucket_size), count
            )
            resolved.append(state.where(f"NOT open AND depth = {step}"))
            count, max_bucket_size = _get_sort_stats(state)
            step *= 2
        return cls(reduce(DataFrame.unionByName, resolved).drop("open"), levels, total)

    def with_common_prefixes(self) -> DataFrame:
        """Return the first occurrence of each distinct suffix with its ``lcp``.

        ``lcp`` is the length of the longest common prefix with the preceding suffix. It is computed
        from the highest bit down, advancing by 2^k whenever the next 2^k symbols of both suffixes
        have the same rank.
        """
        distinct = self.suffixes.groupBy("rank", "size", "remaining", "depth").agg(
            F.min("position").alias("position"), F.min("sequence").alias("sequence")
        )
        first_occurrences = _checkpoint_and_coalesce(distinct, self.count)
        previous = first_occurrences.select(
            F.expr("rank + size AS rank"), F.struct("*").alias("other")
        )
        neighbours = first_occurrences.join(previous, "rank", "left").selectExpr(
            "rank",
            "sequence",
            "position",
            "other.position AS neighbour",
            "least(remaining, other.remaining) AS room",
            "least(depth, coalesce(other.depth, 0)) AS depth",
            "0 AS lcp",
        )
        pairs = _checkpoint_and_coalesce(neighbours, self.count)
        compared = pairs.limit(0)
        for iteration, step in enumerate(sorted(self.levels, reverse=True), 1):
            level = self.levels[step]
            compared = (
                compared.unionByName(pairs.where(f"depth = {step}"))
                .join(
                    level.toDF("here", "mine"), F.expr("here = position + lcp"), "left"
                )
                .join(
                    level.toDF("there", "theirs"),
                    F.expr("there = neighbour + lcp"),
                    "left",
                )
                .withColumn(
                    "lcp", F.expr(f"lcp + IF(lcp < room AND mine = theirs, {step}, 0)")
                )
                .select(pairs.columns)
            )
            if iteration % _LEVELS_PER_CHECKPOINT == 0:
                compared = _checkpoint_and_coalesce(compared, self.count)
        all_pairs = compared.unionByName(pairs.where("depth = 0"))
        return _checkpoint_and_coalesce(
            all_pairs.select("rank", "sequence", "position", "lcp"), self.count
        )

    def earlier_repeats(self) -> DataFrame:
        """Return the ``length`` of the longest previous factor (LPF) at each ``position``.

        The LPF is the longest substring starting there that also starts at an earlier position.
        Its length is the depth of the smallest enclosing LCP interval that contains an earlier
        suffix. Positions with no earlier match are omitted.
        """
        lcp_array = self.with_common_prefixes()
        duplicates = self.suffixes.where("size > 1").join(
            lcp_array, "position", "left_anti"
        )
        repeats = [duplicates.selectExpr("sequence", "position", "remaining AS length")]
        max_offset = (
            lcp_array.agg(F.max(F.col("rank") % (1 << _POSITION_BITS))).first()[0] or 0
        )
        block_bits = get_block_rows(lcp_array.sparkSession).bit_length()
        # A block of n rows leaves about 2 * log(n) unresolved, so the next pass can merge many.
        fan_in_bits = max(1, block_bits // 2)
        while max_offset >> block_bits:
            scanned = materialize(_scan_blocks(lcp_array, block_bits, is_whole=False))
            repeats.append(scanned.select("sequence", "position", "length"))
            lcp_array = scanned.where("length IS NULL").drop("length")
            block_bits = block_bits + fan_in_bits
        scanned = _scan_blocks(lcp_array, _POSITION_BITS, is_whole=True)
        repeats.append(scanned.select("sequence", "position", "length"))
        return reduce(DataFrame.unionByName, repeats).where("length > 0")


def _get_sort_stats(state: DataFrame) -> tuple[int, int | None]:
    """Return the number of suffixes left in the sort and the largest unresolved bucket's size."""
    return state.selectExpr("count(*)", "max(IF(open, size, NULL))").first()


def _checkpoint_and_coalesce(df: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint ``df`` and coalesce it to the number of partitions needed for ``max_rows``.

    Row counts drop quickly between iterations, and their union would otherwise accumulate every
    iteration's partitions.
    """
    return materialize(df).coalesce(max_rows // _ROWS_PER_READ_TASK + 1)


def _double_prefix_length(
    state: DataFrame, step: int, max_bucket_size: int
) -> DataFrame:
    """Refine the ranks from prefixes of length ``step`` to prefixes of length ``2 * step``.

    A resolved suffix is retained only while an unresolved one may still need its rank.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    is_unresolved = F.col("open")
    next_rank = F.max("rank").over(sequence_window.rangeBetween(step, step))
    paired = state.withColumns(
        {
            "next": F.coalesce(F.when(is_unresolved, next_rank), F.lit(_END_SENTINEL)),
            "asked": F.max("open").over(
                sequence_window.rangeBetween(-2 * step, -2 * step)
            ),
            # Resolved suffixes pass through in singleton buckets.
            "bucket": F.when(is_unresolved, F.col("rank")).otherwise(
                -1 - F.col("position")
            ),
        }
    ).where("open OR asked")
    block_rows = get_block_rows(state.sparkSession)
    is_hot = is_unresolved & (F.col("size") > block_rows)
    split = _split_buckets(paired.where(~is_hot))
    if max_bucket_size > block_rows:
        split = split.unionByName(_split_hot_buckets(materialize(paired.where(is_hot))))
    return split.withColumns(
        {
            "rank": F.expr("rank + before"),
            "size": F.col("ties"),
            "depth": F.expr(f"IF(open, {step}, depth)"),
            "open": F.expr(f"ties > 1 AND remaining >= {2 * step}"),
        }
    ).select(state.columns)


def _split_buckets(paired: DataFrame) -> DataFrame:
    """For each suffix, count the suffixes in its bucket that sort ``before`` it and its ``ties``."""
    bucket_window = Window.partitionBy("bucket").orderBy("next")
    offset = F.rank().over(bucket_window) - 1
    return paired.withColumns(
        {"before": offset, "ties": F.count("*").over(bucket_window) - offset}
    )


def _split_hot_buckets(paired: DataFrame) -> DataFrame:
    """Compute ``before`` and ``ties`` from counts per next rank, for buckets too big for a task."""
    counts = materialize(
        paired.groupBy("bucket", "next").agg(F.count("*").alias("ties"))
    )
    blocks = Blocks.plan(counts, ["bucket"], ["next"])
    cumulative = blocks.accumulate(
        blocks.assign(counts), upto=running_sum(F.col("ties"))
    )
    offsets = cumulative.selectExpr("bucket", "next", "upto - ties AS before", "ties")
    return salted_join(paired, offsets, ["bucket", "next"])


def _scan_blocks(lcp_array: DataFrame, block_bits: int, is_whole: bool) -> DataFrame:
    """Compute the LPF ``length`` of suffixes with an earlier suffix on both sides in their block.

    Each resolved suffix is popped, merging its two adjacent intervals (Crochemore and Ilie,
    "Computing Longest Previous Factor in Linear Time", 2008). The rest keep a null length and get
    the ``lcp`` with their new neighbour. If ``is_whole``, each block is an entire partition and is
    padded with a sentinel at both ends so that every suffix is resolved.
    """

    def scan_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        sentinel = [-1] * is_whole
        positions = sentinel + block["position"].to_numpy().tolist() + sentinel
        lcp = [0] * is_whole + block["lcp"].to_numpy().tolist() + [0] * is_whole
        lengths, stack = [None] * len(positions), []
        for index, position in enumerate(positions):
            while (
                len(stack) > 1
                and positions[stack[-2]] < positions[stack[-1]] > position
            ):
                peak = stack.pop()
                lengths[peak] = max(lcp[peak], lcp[index])
                lcp[index] = min(lcp[peak], lcp[index])
            stack.append(index)
        unpadded = slice(is_whole, is_whole + len(block))
        return (
            block.select(["rank", "sequence", "position"])
            .append_column("lcp", pa.array(lcp[unpadded], pa.int32()))
            .append_column("length", pa.array(lengths[unpadded], pa.int32()))
        )

    schema = "rank bigint, sequence bigint, position bigint, lcp int, length int"
    blocks = lcp_array.withColumn("block", F.shiftright("rank", block_bits)).groupBy(
        "block"
    )
    return blocks.applyInArrow(scan_block, schema)
