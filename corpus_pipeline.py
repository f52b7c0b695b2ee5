"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the full output
of the previous stage and is materialized in the shared scratch directory before the next begins.

Every stage processes texts without truncation and returns no rows for empty input. All stages
except the last pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.corpus import WORD, unwrap
from candlemill.llm.line_dedup import dedup_lines
from candlemill.llm.mixing import apply_mix
from candlemill.llm.packing import pack_pieces
from candlemill.llm.simhash import drop_near_duplicates
from candlemill.session import build_session, write_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop the documents it flags.

    Null text is scored as empty text. If there are no toxic examples, all rows are kept. Duplicate
    rows get the same score, and rows scoring at or above the threshold are dropped.
    """
    model = queries.fit_toxicity(docs, queries.read(spark, sf_dir, "labels"))
    scored = model.score(docs.select("text", F.struct("*").alias("row")))
    return unwrap(scored.where(F.col("score") < queries.TOXICITY_THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of consecutive lines and drop documents left without words as a result.

    ``n_chars`` is recomputed when the text changes. Texts that were already null or empty are kept.
    The occurrence with the lowest ID is retained (nulls last). Rows with the same ID and text are
    deduplicated deterministically.
    """
    passthrough = F.struct("*").withField("text", F.lit(""))
    deduped = dedup_lines(docs.select("doc_id", "text", passthrough.alias("row")))
    is_unchanged = F.size("removed_runs") == 0
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unwrap(deduped.where(is_unchanged | F.col("text").rlike(WORD)), **columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster, comparing both current and original texts.

    Line deduplication has already removed the lines that near-duplicates shared, so the original
    texts in ``sf_dir`` for the same IDs are compared too. The lowest ID is kept (nulls last), with
    ties broken by content. All texts without words, including nulls, form one cluster.
    """
    original_docs = queries.read(spark, sf_dir, "documents")
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_SIMHASH, original_docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix.

    Upsampled copies keep their ``doc_id``. Null texts and texts without words are excluded. A null
    source is treated as its own source, and duplicate rows are counted separately.
    """
    return apply_mix(docs, queries.plan_training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a packed sequence.

    A null or empty text yields one piece containing only the end-of-text token. Rows with null or
    duplicate IDs are packed normally. Extra columns are dropped.
    """
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
