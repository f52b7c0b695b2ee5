"""Parquet table storage with atomic, idempotent writes."""

from candlemill.store.store import Store
from candlemill.store.table import Commit, Table

__all__ = ["Commit", "Store", "Table"]
