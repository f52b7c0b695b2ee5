"""Test mixing targets against hand-computed values, and the invariants of pivotal rounding."""

import random
from collections import Counter

import numpy as np
import pytest

from candlemill.llm import queries
from candlemill.llm.mixing import (
    apply_mix,
    cyclic_weights,
    named_weights,
    pivotal_round,
    plan_mix,
)
from tests.llm.helpers import documents, sample


def test_rounding_preserves_total_and_expected_values():
    rng = np.random.default_rng(0)
    expected_copies = np.array([0.3, 1.5, 0.9, 2, 0.05, 0.5, 0])
    sizes = np.array([900, 40, 7, 5, 300, 40, 0])
    outcomes = np.array(
        [pivotal_round(expected_copies, sizes, rng.random(7)) for _ in range(8000)]
    )
    np.testing.assert_allclose(outcomes @ sizes, expected_copies @ sizes)
    np.testing.assert_allclose(outcomes.mean(axis=0), expected_copies, atol=0.02)
    assert (outcomes % 1 > 0).sum(axis=1).max() == 1
    assert (np.abs(outcomes - expected_copies) < 1).all()


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    word_counts = {"B": 10, "a": 100, "é": 60, "ｚ": 0, "😀": 130, None: 100}
    rows = [
        (n, "word\t " * 10, source)
        for source, size in word_counts.items()
        for n in range(size // 10)
    ]
    rows += [(None, None, "ｚ"), (1, " \n", "ｚ")]
    plan_rows = plan_mix(
        documents(spark, rows), cyclic_weights(3, 1, 2), 1.5, 2
    ).collect()
    # Of 600 words, the capped sources get 20, 120, 0 and 200; the two with weight 1 split the rest.
    targets = {"B": 20, "a": 130, "é": 120, "ｚ": 0, "😀": 130, None: 200}
    assert {row.source: row.source_size for row in plan_rows} == word_counts
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            sum(row.size * row.copies for row in plan_rows if row.source == source)
            == target
        )


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning(spark, strained):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randint(1, 40), rng.choice("aaabc")) for n in range(200)]
    rows += [(None, "a much repeated row", "b")] * 100
    docs_df = documents(spark, rows)
    weights = named_weights({"a": 2, "b": 1})
    plan_df = plan_mix(docs_df, weights, most_copies=2, fan_in=6)
    plan_rows = plan_df.collect()
    repartitioned_plan_df = plan_mix(
        documents(spark, rows[::-1]).repartition(3), weights, most_copies=2, fan_in=6
    )
    assert Counter(map(repr, repartitioned_plan_df.collect())) == Counter(
        map(repr, plan_rows)
    )
    assert len(plan_rows) == len(rows)
    assert {row.copies for row in plan_rows} <= {0, 1, 2}
    for source in "abc":
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_query_meets_targets_computed_by_bisection(spark, data_root, tmp_path):
    sample_rows = sample(f"{data_root}/sf0.001", "documents")
    rows = [(row["doc_id"], row["text"], row["source"]) for row in sample_rows]
    rows.append((-1, "long " * 200_000, rows[0][2]))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_pdf = queries.mix_sources(spark, str(tmp_path)).toPandas()
    sizes = {doc_id: len(text.encode().split()) for doc_id, text, _ in rows}
    assert dict(zip(result_pdf.doc_id, result_pdf["size"])) == sizes
    assert set(result_pdf.taken / result_pdf["size"]) <= {0, 1, 2}

    by_source = result_pdf.groupby("source")
    caps = 2 * by_source["size"].sum()
    low = 0
    high = 1e9
    weights = np.resize([3, 1, 2], len(caps))
    for _ in range(80):
        targets = np.minimum(weights * (middle := (low + high) / 2), caps)
        low, high = (
            (middle, high)
            if targets.sum() < 1.5 * sum(sizes.values())
            else (low, middle)
        )
    np.testing.assert_allclose(by_source.target.max(), targets)
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
