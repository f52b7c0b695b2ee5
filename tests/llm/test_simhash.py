"""Test SimHash fingerprints and near-duplicate groups against a Python reference implementation."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from candlemill.llm import queries
from candlemill.llm.pivots import find_near_pairs, find_spanning_edges
from candlemill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from candlemill.operators.graphs import find_min_reachable_nodes
from tests.helpers import get_physical_plan, collect_sorted
from tests.llm.helpers import documents, brute_force_component_ids, random_text


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = (
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum((2 * n > len(shingles)) << bit for bit, n in enumerate(bit_counts))


def make_clustered_fingerprints(count):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=count, dtype=np.uint64)
    fingerprints[: 2 * count // 3] = fingerprints[
        rng.choice([0, 0, 0, 1, 2, 3], 2 * count // 3)
    ]
    for bits in (64, 64, 12, 12, 6):
        flip_masks = np.uint64(1) << rng.integers(bits, size=count, dtype=np.uint64)
        fingerprints ^= flip_masks * (rng.random(count) < 0.7)
    return np.unique(fingerprints)


def test_pivot_table_finds_all_near_pairs_within_a_cell():
    fingerprints = make_clustered_fingerprints(900)
    cell_sizes = np.array([len(fingerprints) - 300, 300])
    cell_ids = np.repeat([0, 1], cell_sizes)
    is_near_pair = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        cell_ids[:, None] == cell_ids
    )
    actual = np.sort(
        np.hstack(list(find_near_pairs(fingerprints, cell_sizes, 3))), axis=0
    ).T
    assert sorted(actual.tolist()) == np.argwhere(np.triu(is_near_pair, 1)).tolist()


def test_splitting_oversized_cells_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(1500)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    edges = find_spanning_edges(fingerprints_df, 3, cell_size=200).toArrow()
    endpoints = (
        np.searchsorted(fingerprints, column.to_numpy().view(np.uint64))
        for column in edges.columns
    )
    pairs = np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3)
    assert np.array_equal(
        find_min_reachable_nodes(*endpoints, len(fingerprints)),
        find_min_reachable_nodes(*pairs, len(fingerprints)),
    )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rng = random.Random(0)
    texts = [None, "", " \t", "One", "one", "É two", "é\u00a0two", "a b c d"]
    for _ in range(12):
        words = random_text(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    rows = [
        *enumerate(texts, -5),
        (0, texts[5]),
        (None, texts[20]),
        (None, "x y " * 40_000),
    ]
    doc_ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = brute_force_component_ids(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert len(set(component_ids)) < len(set(fingerprints))

    docs_df = documents(spark, rows)
    actual = near_duplicate_groups(docs_df).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == Counter(zip(doc_ids, fingerprints, component_ids))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        set(component_ids)
    )


def test_query_salts_hot_fingerprint_and_outputs_hex(spark, tmp_path, strained):
    rng = random.Random(1)
    texts = (
        [random_text(rng, 9) for _ in range(60)] + ["a much copied text"] * 60 + [None]
    )
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    groups_df = queries.group_near_duplicates(spark, str(tmp_path))
    assert "_salt" in get_physical_plan(groups_df)
    assert collect_sorted(groups_df) == [
        (n, f"{reference_fingerprint(text):016x}", texts.index(text))
        for n, text in enumerate(texts)
    ]


def test_salts_skewed_group_of_distinct_fingerprints(spark, strained):
    rng = random.Random(2)
    passage = random_text(rng, 600)
    texts = [f"{passage} {random_text(rng, 4)}" for _ in range(80)] + [
        random_text(rng, 9) for _ in range(20)
    ]
    fingerprints, texts = zip(
        *{reference_fingerprint(text): text for text in texts}.items()
    )
    component_ids = brute_force_component_ids(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert re.search(
        r"hashpartitioning\(component#\w+, _salt", get_physical_plan(groups_df)
    )
    assert collect_sorted(groups_df, "doc_id", "component_id") == list(
        enumerate(component_ids)
    )


def test_deduplicates_remaining_documents_by_original_text(spark):
    originals = [
        *((n, "once the same") for n in (1, 2, 3, None)),
        (4, "quite another text"),
    ]
    cleaned = [(n, f"what is left of {n} is just {n}") for n in (2, 3, 4, 5, None)]
    deduped_df = drop_near_duplicates(
        documents(spark, cleaned), originals=documents(spark, originals)
    )
    assert collect_sorted(deduped_df, "doc_id") == [(None,), (2,), (4,), (5,)]
