"""Align a corpus's tokens across two tokenizers and count the linked token id pairs.

A text is split into groups at the byte offsets where both tokenizers end a token, and two tokens
are linked if their byte ranges overlap. Many groups are exact matches: one token on each side with
identical bytes. Each task counts those in a vocabulary-sized vector, so only the id pairs of the
other groups are shuffled. Texts are encoded once, and neither they nor their ids are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import list_offsets, slice_by_budget, slice_texts
from candlemill.llm.corpus import doc_id, text_or_empty
from candlemill.llm.token_links import Links, Tokens, id_spellings
from candlemill.llm.tokenizer_pair import TokenizerPair
from candlemill.operators.skew import broadcast_rows
from candlemill.session import write_scratch

_ID_BYTES_PER_BATCH = 1 << 19
# Count vectors are split into chunks of this many ids, which are summed in parallel.
_VECTOR_CHUNK_SIZE = 1024
# A task buffers this many pair counts before emitting a partial aggregate.
_PAIRS_PER_BATCH = 1 << 20

_Slices = Iterator[tuple[pa.RecordBatch, Links]]


@dataclass(frozen=True)
class Alignment:
    """A corpus encoded by byte-level BPE tokenizer A and SentencePiece model B; see :meth:`of`.

    Attributes:
        tokens: Each ``row`` with its ``doc_id`` and its packed token ids ``a`` and ``b``.
        id_type: The dtype of the packed ids.
        lengths: The byte length of each token, indexed by id, for A and for B.
        twins: Maps each id of A to the id of B with identical bytes, or -1 if there is none.
    """

    tokens: DataFrame
    id_type: np.dtype
    lengths: tuple[np.ndarray, np.ndarray]
    twins: np.ndarray

    @classmethod
    def of(
        cls, docs: DataFrame, byte_bpe_file: str, sentencepiece_file: str
    ) -> "Alignment":
        """Encode each text with a leading space, without truncation or special tokens.

        A text has no tokens if it is null or empty, or if it does not round-trip through both
        tokenizers. Duplicate rows and null ids are kept. Other columns are ignored, and empty input
        gives empty results. The tokenizer files are read on the driver and broadcast.
        """
        files = (
            Path(byte_bpe_file).read_text("utf-8"),
            Path(sentencepiece_file).read_bytes(),
        )
        # Workers reuse broadcast values across tasks, which also preserves the word cache.
        broadcast_state = docs.sparkSession.sparkContext.broadcast({"files": files})

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = broadcast_state.value
            for batch in batches:
                if "pair" not in state:
                    state["pair"] = TokenizerPair(*state["files"])
                for chunk in slice_texts(batch["text"]):
                    a, b = map(_pack_ids, state["pair"].encode(batch["text"][chunk]))
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk], "a": a, "b": b}
                    )

        text = text_or_empty()
        prefixed = (
            F.when(text != "", F.concat(F.lit(" "), text)).otherwise("").cast("binary")
        )
        encoded = docs.select(doc_id(), prefixed.alias("text")).mapInArrow(
            encode, "doc_id bigint, a binary, b binary"
        )
        tokens = write_scratch(
            encoded.withColumn("row", F.monotonically_increasing_id()), "tokens"
        )
        pair = TokenizerPair(*files)
        lengths = tuple(
            pc.binary_length(side).to_numpy() for side in (pair.a_bytes, pair.b_bytes)
        )
        return cls(tokens, pair.id_type, lengths, pair.twins())

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``groups`` for each ``row``.

        Groups are serialized as ``a1,a2|b1;a3|b2,b3``; use :func:`parse_groups` to parse them.
        """
        vocab_size = max(map(len, self.lengths))

        def summarize_groups(chunks: _Slices) -> Iterator[dict]:
            id_strings = id_spellings(vocab_size)
            for batch, links in chunks:
                yield {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "n_a": np.diff(links.a.offsets),
                    "n_b": np.diff(links.b.offsets),
                    "n_groups": links.per_text(links.closes),
                    "groups": links.written(id_strings),
                }

        count_fields = "n_a bigint, n_b bigint, n_groups bigint"
        return self._over_links(
            summarize_groups,
            f"row bigint, doc_id bigint, {count_fields}, groups string",
        )

    @cached_property
    def pair_counts(self) -> DataFrame:
        """The corpus-wide link ``count`` of each linked (``a_id``, ``b_id``) pair.

        ``as_twins`` counts the links that are one-to-one exact matches. ``is_best`` flags the
        highest count for each ``b_id``, including ties.
        """
        exact_match_ids = self.twins

        def count_pairs(chunks: _Slices) -> Iterator[dict]:
            exact_counts = np.zeros(len(exact_match_ids), np.int64)
            pending = []
            for _, links in chunks:
                a, b = links.ids()
                is_exact = links.is_alone() & (exact_match_ids.take(a) == b)
                exact_counts += np.bincount(
                    a.compress(is_exact), minlength=len(exact_match_ids)
                )
                pending.append(pc.value_counts(_encode_pairs(a, b).compress(~is_exact)))
                if sum(map(len, pending)) >= _PAIRS_PER_BATCH:
                    yield _pair_count_columns(pending)
                    pending = []
            if pending:
                yield _pair_count_columns(pending)
            yield _vector_count_columns(exact_counts)

        partial_counts = self._over_links(
            count_pairs, "key bigint, count bigint, vector binary"
        )
        partial_counts = write_scratch(partial_counts, "tallies")
        exact = (
            partial_counts.where("vector IS NOT NULL")
            .groupBy("key")
            .applyInArrow(
                _make_vector_adder(exact_match_ids), "key bigint, count bigint"
            )
            .withColumn("as_twins", F.col("count"))
        )
        inexact = partial_counts.where("vector IS NULL").selectExpr(
            "key", "count", "0L AS as_twins"
        )
        totals = (
            inexact.unionByName(exact)
            .groupBy(
                F.expr("int(key >> 32) AS a_id"),
                F.expr("int(key & 4294967295) AS b_id"),
            )
            .agg(F.sum("count").alias("count"), F.sum("as_twins").alias("as_twins"))
        )
        # Each window partition has at most one row per id of A.
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        return write_scratch(
            totals.withColumn("is_best", F.col("count") == max_count), "pairs"
        )

    def support(self) -> DataFrame:
        """Return ``n_links``, ``n_best`` (links with a best pair) and ``count_sum`` per ``row``.

        The most frequent pairs, up to the broadcast limit, are looked up map-side. Only the links
        of rarer pairs are joined, so that join has no hot keys.
        """
        key = F.expr("(bigint(a_id) << 32) + b_id AS key")
        pairs = self.pair_counts.select(key, "count", "is_best")
        is_frequent = _is_most_frequent(pairs, broadcast_rows(pairs.sparkSession))
        frequent_pairs = pairs.where(is_frequent).toArrow().sort_by("key")
        # Append a sentinel entry for pairs missing from the lookup table.
        columns = zip(frequent_pairs.itercolumns(), (np.iinfo(np.int64).max, 0, False))
        broadcast_lookup = pairs.sparkSession.sparkContext.broadcast(
            [np.append(column.to_numpy(), sentinel) for column, sentinel in columns]
        )

        def score_links(chunks: _Slices) -> Iterator[dict]:
            keys, counts, is_best = broadcast_lookup.value
            for batch, links in chunks:
                link_keys = _encode_pairs(*links.ids())
                encoded = pa.array(link_keys).dictionary_encode()
                distinct_keys = encoded.dictionary.to_numpy()
                codes = encoded.indices.to_numpy()
                positions = keys.searchsorted(distinct_keys)
                positions[keys[positions] != distinct_keys] = -1
                weights = counts[positions].take(codes)
                rare_indices = np.flatnonzero(weights == 0)
                rare_offsets = rare_indices.searchsorted(links.offsets).astype(np.int32)
                yield {
                    "row": batch["row"],
                    "n_links": np.diff(links.offsets),
                    "n_best": links.per_text(is_best[positions].take(codes)),
                    "count_sum": links.per_text(weights),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, link_keys[rare_indices]
                    ),
                }

        metric_cols = ["n_links", "n_best", "count_sum"]
        schema = "row bigint, n_links bigint, n_best bigint, count_sum bigint, rare array<bigint>"
        partial_scores = write_scratch(self._over_links(score_links, schema), "support")
        rare_scores = (
            partial_scores.select("row", F.explode("rare").alias("key"))
            .join(pairs.where(~is_frequent), "key")
            .selectExpr(
                "row",
                "0L AS n_links",
                "bigint(is_best) AS n_best",
                "count AS count_sum",
            )
        )
        sums = (F.sum(name).alias(name) for name in metric_cols)
        return (
            partial_scores.drop("rare")
            .unionByName(rare_scores)
            .groupBy("row")
            .agg(*sums)
        )

    def _over_links(
        self, func: Callable[[_Slices], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's (rows, links) chunks to produce the output columns."""
        id_type, lengths = self.id_type, self.lengths

        def iter_links(batches: Iterator[pa.RecordBatch]) -> _Slices:
            for batch in batches:
                for chunk in slice_by_budget(
                    pc.binary_length(batch["a"]).to_numpy(), _ID_BYTES_PER_BATCH
                ):
                    a, b = (_unpack_ids(batch[side][chunk], id_type) for side in "ab")
                    yield batch[chunk], Links.between(
                        Tokens(*a, lengths[0]), Tokens(*b, lengths[1])
                    )

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from map(pa.record_batch, func(iter_links(batches)))

        return self.tokens.mapInArrow(map_partition, schema)


def parse_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with the id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        ids = (F.split(F.split_part(group, F.lit("|"), F.lit(n)), ",") for n in (1, 2))
        return F.struct(
            *(side.cast("array<int>").alias(name) for name, side in zip("ab", ids))
        )

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    values = ids.flatten().to_numpy()
    buffers = [
        None,
        pa.py_buffer(list_offsets(ids) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    ends = (
        np.cumsum(pc.binary_length(packed).to_numpy(), dtype=np.int64)
        // id_type.itemsize
    )
    return np.frombuffer(b"".join(packed.to_pylist()), id_type), np.concatenate(
        [[0], ends]
    )


def _encode_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) + b


def _pair_count_columns(value_counts: list[pa.StructArray]) -> dict:
    table = pa.Table.from_struct_array(pa.chunked_array(value_counts))
    totals = table.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    key, count = (totals[name].combine_chunks() for name in ("values", "counts_sum"))
    return {"key": key, "count": count, "vector": pa.nulls(len(key), pa.binary())}


def _vector_count_columns(counts: np.ndarray) -> dict:
    """Return the non-zero chunks of a count vector, each keyed by its first id."""
    starts = (
        np.unique(np.flatnonzero(counts) // _VECTOR_CHUNK_SIZE) * _VECTOR_CHUNK_SIZE
    )
    chunks = pa.array(
        [counts[start : start + _VECTOR_CHUNK_SIZE].tobytes() for start in starts],
        pa.binary(),
    )
    return {"key": starts, "count": pa.nulls(len(starts), pa.int64()), "vector": chunks}


def _make_vector_adder(exact_match_ids: np.ndarray) -> Callable:
    def sum_vectors(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch["vector"])
        total = sum(np.frombuffer(chunk.as_buffer(), np.int64) for chunk in chunks)
        a = np.flatnonzero(total) + key[0].as_py()
        yield pa.record_batch(
            {"key": _encode_pairs(a, exact_match_ids[a]), "count": total[total > 0]}
        )

    return sum_vectors


def _is_most_frequent(pairs: DataFrame, row_budget: int) -> Column:
    """Return a predicate that selects at most ``row_budget`` of the most frequent pairs.

    Pairs are bucketed by the bit length of their count, and whole buckets are taken, highest first.
    """
    bit_length = F.length(F.bin("count"))
    min_bits = 64
    for bits, bucket_size in sorted(
        pairs.groupBy(bit_length).count().collect(), reverse=True
    ):
        if bucket_size > row_budget:
            break
        row_budget = row_budget - bucket_size
        min_bits = bits
    return bit_length >= min_bits
