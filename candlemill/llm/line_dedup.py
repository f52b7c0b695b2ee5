"""Deduplicate repeated runs of lines, keeping the first occurrence.

Unique lines cannot be part of a repeat, so only the spans between them are indexed, and identical
spans are indexed only once. A suffix array over the spans finds the maximal runs that duplicate
earlier ones. Texts are shuffled once, to join them with the line numbers to remove.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import let
from candlemill.llm.corpus import (
    digest,
    deduplicate_by_key,
    document_key,
    sort_for_monotonic_ids,
    unwrap,
    text_or_empty,
)
from candlemill.llm.suffix_array import SuffixArray, with_symbol_ranks
from candlemill.operators.skew import salted_join
from candlemill.session import write_scratch

_TRIM_CHARS = " \t\r"


def dedup_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove every maximal run of lines that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id`` (nulls last, ties broken by the text), then by line number.
    The first occurrence of a line is always kept, and by default all later ones are removed; raise
    ``min_lines`` or ``min_chars`` to keep short runs. Lines are trimmed before comparison. Blank
    lines are ignored, and are removed only when they fall inside a removed run.

    Returns the documents with updated ``text`` and their ``removed_runs`` as zero-based
    (``first_line``, ``last_line``) ranges, which may overlap. Null and empty texts are unchanged,
    fully duplicated texts become empty, and long texts are not truncated. Rows with the same id
    and text are deduplicated, as in ``deduplicate_by_key``. An existing ``removed_runs`` column is
    overwritten. Empty input produces empty output.
    """
    lines = write_scratch(_hash_lines(docs), "lines")
    spans = write_scratch(_find_repeated_spans(lines), "stretches")
    runs = (
        _find_maximal_runs(spans)
        .where((F.col("n_lines") >= min_lines) & (F.col("n_chars") >= min_chars))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias(
                "runs"
            )
        )
    )
    text = F.col("row.text").cast("string")
    removed = F.col("runs")
    return unwrap(
        deduplicate_by_key(docs).join(runs, "key", "left"),
        text=F.when(removed.isNull(), text).otherwise(_remove_runs(text, removed)),
        removed_runs=F.coalesce(removed, F.array()),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return a 128-bit hash of each non-blank line, with positions increasing in corpus order."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.length(line).alias("chars"),
            F.xxhash64(line).alias("high"),
            F.xxhash64(F.lit(1), line).alias("low"),
        )

    trimmed = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.trim(line, F.lit(_TRIM_CHARS))
    )
    lines = F.filter(F.transform(trimmed, hash_line), lambda line: line["chars"] > 0)
    hashed = docs.select(document_key(), lines.alias("lines")).dropDuplicates(["key"])
    ordered = sort_for_monotonic_ids(hashed, "key").select("key", F.inline("lines"))
    return ordered.withColumn("position", F.monotonically_increasing_id())


def _find_repeated_spans(lines: DataFrame) -> DataFrame:
    """Group consecutive non-unique lines into spans. ``rank`` identifies a line's content."""
    line_counts = (
        lines.groupBy("high", "low").agg(F.count("*").alias("size")).where("size > 1")
    )
    repeated = salted_join(
        lines, with_symbol_ranks(line_counts, "high", "low"), ["high", "low"]
    )
    doc_window = Window.partitionBy("key").orderBy("position")
    line = F.struct("position", "number", "rank", "size", "chars", "chars_upto")
    return (
        repeated.withColumns(
            {
                "stretch": F.col("position") - F.row_number().over(doc_window),
                "chars_upto": F.sum("chars").over(doc_window),
            }
        )
        .groupBy("key", "stretch")
        .agg(
            F.min("position").alias("sequence"),
            F.sort_array(F.collect_list(line)).alias("lines"),
        )
        .drop("stretch")
    )


def _find_maximal_runs(spans: DataFrame) -> DataFrame:
    """Find runs that duplicate an earlier run and are not contained in a longer duplicate."""
    distinct_spans = write_scratch(
        spans.groupBy(digest("lines.rank").alias("content")).agg(
            F.min("sequence").alias("sequence"),
            F.first("lines.rank").alias("ranks"),
            F.first("lines.size").alias("sizes"),
        ),
        "sequences",
    )
    suffixes = distinct_spans.selectExpr(
        "sequence",
        """inline(transform(ranks, (rank, i) -> named_struct(
            'position', sequence + i, 'remaining', size(ranks) - i, 'rank', rank, 'size', sizes[i]
        )))""",
    )
    duplicate_spans = spans.selectExpr(
        "sequence", "sequence AS position", "size(lines.number) AS length"
    ).join(distinct_spans, "sequence", "left_anti")
    repeats = (
        SuffixArray.sort(suffixes)
        .earlier_repeats()
        .unionByName(duplicate_spans)
        .repartition("sequence")
        .groupBy("sequence", F.expr("int(position - sequence + length - 1) AS last"))
        .agg(F.expr("int(min(position - sequence)) AS first"))
        .groupBy("sequence")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )
    bounds_expr = (
        "run -> struct(run, lines[run.first] AS top, lines[run.last] AS bottom)"
    )
    return (
        spans.join(repeats, "sequence")
        .selectExpr(
            "key", f"inline(transform(runs, {bounds_expr})) AS (run, top, bottom)"
        )
        .selectExpr(
            "key",
            "top.number AS first_line",
            "bottom.number AS last_line",
            "run.last - run.first + 1 AS n_lines",
            "bottom.chars_upto - top.chars_upto + top.chars AS n_chars",
        )
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    """Remove the given line ranges from the text. Run starts and ends must both be ascending."""

    def slice_between_runs(lines: Column) -> Column:
        prev_ends = F.concat(F.array(F.lit(-1)), runs["last_line"])
        next_starts = F.concat(runs["first_line"], F.array(F.size(lines)))
        return F.zip_with(
            prev_ends,
            next_starts,
            lambda a, b: F.slice(lines, a + 2, F.greatest(b - a - 1, F.lit(0))),
        )

    return F.array_join(F.flatten(let(F.split(text, "\n"), slice_between_runs)), "\n")
