"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candlemill.llm.arrays import slice_texts, to_utf8_bytes
from candlemill.llm.corpus import (
    deduplicate_by_key,
    doc_id,
    document_key,
    unwrap,
    text_or_empty,
)
from candlemill.llm.pivots import find_spanning_edges
from candlemill.operators.graphs import connected_components
from candlemill.operators.skew import salted_join
from candlemill.session import materialize, write_scratch

_HASH_SEED = 42
# Largest batch whose per-bit counts are guaranteed to fit in a uint16.
_HASH_BATCH_SIZE = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance at which two fingerprints are linked.
        cell_size: Maximum number of fingerprints searched together. Does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_size: int = 1024


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row.

    ``component_id`` is the minimum non-null id in the connected component. Null texts and texts
    with no words have fingerprint 0 and are linked like any other. Duplicate rows are preserved.
    Fingerprints are deduplicated before the search, so exact copies add no search cost. Texts are
    not truncated, other columns are ignored, and empty input gives empty output.
    """
    doc_fingerprints, groups = _build_fingerprint_groups(docs, config)
    return salted_join(doc_fingerprints, groups, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the minimum id, with ties broken by text.

    Cleaning can remove the very content that near duplicates shared. If the uncleaned ``originals``
    are given, the remaining ids are also deduplicated by their original groups.
    """
    _, groups = _build_fingerprint_groups(docs, config)
    canonical = groups.where("own = first").select("first.*")
    if originals is not None:
        original_groups = near_duplicate_groups(originals, config).join(
            canonical, "doc_id", "left_semi"
        )
        original_groups = materialize(original_groups)
        min_ids = original_groups.groupBy("component_id").agg(
            F.min("doc_id").alias("doc_id")
        )
        canonical = canonical.join(
            original_groups.join(min_ids, "doc_id", "left_anti"), "doc_id", "left_anti"
        )
    return unwrap(deduplicate_by_key(docs).join(canonical.select("key"), "key"))


def _build_fingerprint_groups(
    docs: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row and the group of each distinct fingerprint.

    ``own`` is the first document with that fingerprint, and ``first`` is the first in its group.
    """
    fingerprint_col = fingerprint(text_or_empty(), config.shingle_words).alias(
        "fingerprint"
    )
    doc_fingerprints = write_scratch(
        docs.select(document_key(), doc_id(), fingerprint_col), "fingerprints"
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct("key", "doc_id")).alias("own")
        )
    )
    edges = find_spanning_edges(
        distinct_fingerprints, config.max_distance, config.cell_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_components = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
    )
    singletons = with_components.where("component IS NULL").withColumn(
        "first", F.col("own")
    )
    linked = with_components.where("component IS NOT NULL")
    canonical = materialize(
        linked.groupBy("component").agg(F.min("own").alias("first"))
    )
    return doc_fingerprints, salted_join(linked, canonical, ["component"]).unionByName(
        singletons
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a non-null text column as a long.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A bit is set if it is
    set in the XXH64 hashes of more than half of the shingles, counting duplicates.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded_texts = (
                raw
                for chunk in slice_texts(texts)
                for raw in to_utf8_bytes(texts[chunk])
            )
            packed = b"".join(
                _compute_fingerprint(raw, shingle_words) for raw in encoded_texts
            )
            yield pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
