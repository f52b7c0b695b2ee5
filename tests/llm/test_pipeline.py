"""Test the pipeline stages on a synthetic corpus with known toxic, duplicate and edge-case rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.llm import queries
from candlemill.session import write_scratch
from tests.helpers import make_df
from tests.llm.helpers import documents, random_text

TOXIC_DOC_IDS = range(0, 300, 5)
COPY = 301
NEAR_COPY = 302
BORROWER = 303
ORIGINAL = 1
REVISION, DRAFT = 304, 4
# Enough unique text that BORROWER is not a near-duplicate of the document it copies.
UNIQUE_LINE = random_text(random.Random(1), 60)


def write_tables(spark, folder, rows, labels):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(0)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {n: random_text(rng, rng.randint(60, 120)) for n in range(300)}
    for n in TOXIC_DOC_IDS:
        texts[n] = " ".join(
            f"{random_text(rng, 25)} zork{rng.choice('aeiou')}" for _ in range(4)
        )
    texts[ORIGINAL] = texts[COPY] = random_text(rng, 6000)
    texts[NEAR_COPY] = f"{texts[ORIGINAL]} more"
    texts[DRAFT] = "\n".join(random_text(rng, 600) for _ in range(10))
    texts[REVISION] = f"{texts[DRAFT]}\nrevised"
    texts[BORROWER] = f"{UNIQUE_LINE}\n{texts[2]}"
    rows = [(n, text, "abc"[n % 3]) for n, text in texts.items()]
    rows += [rows[3], (400, None), (401, ""), (None, random_text(rng, 80))]
    labels = [
        *((n, int(n in TOXIC_DOC_IDS)) for n in range(240)),
        (None, 1),
        (7, None),
        (0, 1),
    ]
    docs_df = write_tables(spark, folder, rows, labels)
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        previous_df = docs_df
        docs_df = write_scratch(stage(spark, docs_df, folder), name)
        assert name == "packing" or docs_df.dtypes == previous_df.dtypes
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def get_dropped_doc_ids(before, after):
    return set(
        Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)
    )


def test_toxicity_filter_drops_only_toxic_documents(results):
    assert get_dropped_doc_ids(results["input"], results["toxicity"]) == set(
        TOXIC_DOC_IDS
    )


def test_line_dedup_removes_later_occurrences_of_passages(results):
    assert get_dropped_doc_ids(results["toxicity"], results["line_dedup"]) == {COPY, 3}
    changed_rows = set(results["line_dedup"]) - set(results["toxicity"])
    assert {(row.doc_id, row.text, row.n_chars) for row in changed_rows} == {
        (BORROWER, UNIQUE_LINE, len(UNIQUE_LINE)),
        (REVISION, "revised", 7),
    }


def test_drops_near_duplicates_even_after_shared_lines_are_removed(results):
    assert get_dropped_doc_ids(
        results["line_dedup"], results["simhash_near_dedup"]
    ) == {NEAR_COPY, REVISION, 401}


def test_mix_uses_retained_documents_and_is_fully_packed(results):
    assert set(results["mixing"]) <= set(results["simhash_near_dedup"])
    copy_counts = Counter(row.doc_id for row in results["mixing"])
    assert set(copy_counts.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == copy_counts
    )
    assert all(len(row.ids) == 4 * row.length for row in results["packing"])


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.score_toxicity,
        queries.group_near_duplicates,
        queries.mix_sources,
        queries.pack_sequences,
        queries.remove_repeated_lines,
    ],
)
def test_empty_input(spark, tmp_path, query):
    write_tables(spark, tmp_path, [], [])
    assert query(spark, str(tmp_path)).collect() == []
