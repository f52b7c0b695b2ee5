"""A collection of tables under one root folder."""

import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.keys import KeySet
from candlemill.schemas import MODELS, STORE_TABLES, TableSpec
from candlemill.session import new_scratch_path
from candlemill.store.files import Folder
from candlemill.store.table import Table


class Store:
    """The tables under one root folder on shared storage.

    Tables are initialized on first use. If ``<seed>/<name>.parquet`` exists, the table references
    those files in place and never modifies them; otherwise it starts empty. The seed defaults to
    the store's own folder, so a folder of plain Parquet tables can be opened as a store, even if
    it predates the interval column.
    """

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._seed = Folder(spark, seed or path)
        if seed and not self._seed.has("."):
            raise FileNotFoundError(f"The seed folder {seed} does not exist.")
        self._tables: dict[str, Table] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str, seed: str | None = None) -> "Store":
        """Open a store and initialize all five tables. This is idempotent."""
        store = cls(spark, path, seed)
        for spec in STORE_TABLES:
            store.table(spec)
        return store

    @classmethod
    def scratch_copy(cls, spark: SparkSession, seed: str) -> "Store":
        """Create a store in the shared scratch folder, seeded with the tables under ``seed``."""
        return cls(spark, new_scratch_path(spark, "store"), seed)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, initializing it if it does not exist yet."""
        if spec.name not in self._tables:
            table = Table(self.spark, f"{self.path}/{spec.name}", spec)
            if not table.history():
                seed_name = f"{spec.name}.parquet"
                if self._seed.has(seed_name):
                    table.adopt(self._seed.locate(seed_name))
                else:
                    table.create()
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def read(self, spec: TableSpec, near: KeySet | None = None) -> DataFrame:
        """Read a table's current rows, optionally pruned to the partitions of the ``near`` keys."""
        return self.table(spec).read(near=near)

    def keep_model(self, name: str, save_fn: Callable[[str], object]) -> None:
        """Save a model to a new folder with ``save_fn``, then register it under ``name``."""
        folder = f"{MODELS.name}/{name}-{uuid.uuid4().hex}"
        save_fn(f"{self.path}/{folder}")
        entry = self.spark.range(1).select(
            F.lit(name).alias("name"), F.lit(folder).alias("folder")
        )
        self.table(MODELS).upsert(entry)

    def model_path(self, name: str) -> str | None:
        """Return the path of the latest model registered under ``name``, if any."""
        entry = self.read(MODELS).where(F.col("name") == name).first()
        return f"{self.path}/{entry.folder}" if entry else None

    def sql(self, statement: str, parameters: Sequence[Any] = ()) -> DataFrame:
        """Run Spark SQL over the five tables, binding each ``?`` to the next parameter."""
        for spec in STORE_TABLES:
            self.read(spec).createOrReplaceTempView(spec.name)
        return self.spark.sql(statement, args=list(parameters))
