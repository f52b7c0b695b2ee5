"""Job that searches for new factors and saves the top performers to the catalog."""

import hashlib
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import time_literal
from candlemill.plans.catalog import utc_now
from candlemill.research.mining import Search, search_factors
from candlemill.schemas import FACTOR_MASTER, FACTOR_VALUES, PRICE_VOLUME
from candlemill.store import Store

MINED_PREFIX = "mined_"
_DIGITS = 10

_REPORT_SCHEMA = pa.schema(
    {
        "place": pa.int32(),
        "factor_name": pa.string(),
        "factor_formula": pa.string(),
        "generation": pa.int32(),
        "n_periods": pa.int64(),
        "search_sharpe": pa.float64(),
        "holdout_sharpe": pa.float64(),
        "historical_sharpe": pa.float64(),
        "evidence": pa.float64(),
    }
)


def mined_name(formula: str) -> str:
    """Return a deterministic catalog name derived from the formula's hash."""
    return MINED_PREFIX + hashlib.sha256(formula.encode()).hexdigest()[:_DIGITS]


def mine_into_catalog(
    store: Store,
    top_n: int = 10,
    search: Search = Search(),
    now: datetime | None = None,
) -> DataFrame:
    """Search for factors, save the best ``top_n`` to the catalog and return them in rank order.

    Previously mined factors are re-evaluated and removed if they no longer rank among the best.
    User-defined entries are never modified.
    """
    catalog_table = store.table(FACTOR_MASTER)
    catalog_df = catalog_table.read()
    values_df = store.read(FACTOR_VALUES)
    bars_df = store.read(PRICE_VOLUME)
    mined_name_expr = F.concat(
        F.lit(MINED_PREFIX), F.sha2("factor_formula", 256).substr(1, _DIGITS)
    )
    mined_df = catalog_df.where(F.col("factor_name") == mined_name_expr)
    existing_formulas = dict(mined_df.select("factor_name", "factor_formula").collect())
    top_factors = search_factors(
        bars_df, values_df, sorted(existing_formulas.values()), top_n, search
    )

    rows = [
        (rank, mined_name(factor.formula), *factor)
        for rank, factor in enumerate(top_factors, 1)
    ]
    records = [dict(zip(_REPORT_SCHEMA.names, row, strict=True)) for row in rows]
    report_df = store.spark.createDataFrame(
        pa.Table.from_pylist(records, _REPORT_SCHEMA)
    )
    if top_factors:
        names_to_replace = [
            *existing_formulas,
            *(mined_name(factor.formula) for factor in top_factors),
        ]
        catalog_table.replace(
            report_df.withColumn("generation_time", time_literal(now or utc_now())),
            catalog_df.select("factor_name").where(
                F.col("factor_name").isin(names_to_replace)
            ),
        )
    return report_df
