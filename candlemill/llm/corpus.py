"""Document keys, used to join results computed on narrow projections back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def digest(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values; 64 bits would collide across billions of rows."""
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hashes))


def document_key(*extra_cols: str) -> Column:
    """Build a ``key`` shared only by rows with equal ``doc_id``, ``text`` and ``extra_cols``.

    The key is never null and sorts by ``doc_id`` with nulls last, so ordering is deterministic even
    when ids are missing or duplicated.
    """
    unsigned_id = doc_id().bitwiseXOR(F.lit(-(2**63)))
    sort_prefix = F.coalesce(F.lpad(F.hex(unsigned_id), 18, "0"), F.lit("F" * 18))
    return F.concat(
        F.unhex(sort_prefix), digest(text_or_empty(), F.isnull("text"), *extra_cols)
    ).alias("key")


def wrap_with_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_cols), F.struct("*").alias("row"))


def deduplicate_by_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply :func:`wrap_with_key` and keep one row per key.

    Keeps the row whose other columns sort first as JSON. Duplicates are combined map-side, before
    the shuffle.
    """
    tiebreaker = F.to_json(F.col("row").withField("text", F.lit("")))
    wrapped = wrap_with_key(docs, *extra_cols).withColumn("others", tiebreaker)
    return wrapped.groupBy("key").agg(F.min_by("row", "others").alias("row"))


def unwrap(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. ``columns`` replace fields of the same name or are appended."""
    row = F.col("row")
    fields = [(name, row[name]) for name in wrapped.schema["row"].dataType.names]
    updated = [(name, columns.pop(name.lower(), field)) for name, field in fields]
    return wrapped.select(
        *(value.alias(name) for name, value in [*updated, *columns.items()])
    )


def sort_for_monotonic_ids(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition and sort distinct rows so ``monotonically_increasing_id`` follows the sort."""
    return df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
