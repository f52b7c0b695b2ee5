"""Parquet input readers that always apply the declared schema."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import TableSpec, to_ddl


def table_path(base_dir: str, spec: TableSpec) -> str:
    """Return the table's path in a directory of plain Parquet tables."""
    return f"{base_dir.rstrip('/')}/{spec.name}.parquet"


def read_path(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or directory."""
    return spark.read.schema(to_ddl(spec.columns)).parquet(path)


def read_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table from a directory of plain Parquet tables."""
    return read_path(spark, table_path(base_dir, spec), spec)


def read_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land at a path, oldest first."""
    reader = spark.readStream.schema(to_ddl(spec.columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only when the path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a newly read input across all cores before expensive per-row processing.

    The shuffle is skipped if the input has more partitions than cores, as any large input does.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, unique_key)
    )
