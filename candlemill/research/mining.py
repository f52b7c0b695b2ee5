"""A beam search for new factors built from existing ones.

Generation 0 scores every built-in and stored factor. Each later generation blends the best formulas
so far with the ranks of the strongest existing factors, or smooths them, and evaluates its
candidates in one batch. Scores are annualised from daily spreads, so the search reads daily bars.
All candidates share one holdout start date, so their out-of-sample Sharpe ratios show how much of
the in-sample performance is overfitting. Formulas with identical daily returns, such as those with
equal ranks, are deduplicated by keeping the shortest.
"""

import logging
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.factors.builtin import BUILTIN_NAMES, IS_BUILTIN
from candlemill.factors.compute import compute_wide_factors
from candlemill.factors.evaluation import Evaluator
from candlemill.factors.formulas import Workbook, reference
from candlemill.functions.times import day_start, time_literal
from candlemill.operators.dedupe import keep_first
from candlemill.operators.skew import measure_groups
from candlemill.research.performance import (
    IS_DAILY,
    compute_spreads_from_arrays,
    compute_daily_spreads,
    get_known_next_returns,
    sharpe_ratio,
)
from candlemill.research.sections import TIME
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize

log = logging.getLogger(__name__)

IN_SAMPLE_FRACTION = 0.7
MIN_PERIODS = 15
SMOOTHING_BARS = 3


@dataclass(frozen=True)
class Search:
    """Beam search configuration.

    Attributes:
        generations: Number of times to extend the best formulas.
        beam: Beam width, the number of formulas extended in each generation.
        ingredients: Number of top existing factors available as blend terms.
        holdout_from: Start of the holdout period. By default, 70% of the days on which any
            factor can be scored precede it. Factors with too little in-sample history are logged.
    """

    generations: int = 3
    beam: int = 3
    ingredients: int = 6
    holdout_from: datetime | None = None


class Blend(NamedTuple):
    """A sum of signed terms such as ``- rank(rsi_14)``, some of which are smoothed together."""

    plain: frozenset[str] = frozenset()
    smoothed: frozenset[str] = frozenset()

    @property
    def formula(self) -> str:
        """The canonical formula string; equal blends produce identical strings."""

        def format_sum(terms: Iterable[str]) -> str:
            return " ".join(sorted(terms)).removeprefix("+ ")

        decayed = (
            [f"+ decay({format_sum(self.smoothed)}, {SMOOTHING_BARS})"]
            if self.smoothed
            else []
        )
        return format_sum([*decayed, *self.plain])

    def offspring(self, terms: Iterable[str]) -> Iterator["Blend"]:
        """Yield the child blends formed by adding one term or applying smoothing."""
        for term in set(terms) - self.plain - self.smoothed:
            yield Blend(self.plain | {term}, self.smoothed)
        if not self.smoothed:
            yield Blend(smoothed=self.plain)


class Candidate(NamedTuple):
    """A scored formula and the generation that produced it (0 for pre-existing formulas).

    ``evidence`` is the in-sample Sharpe ratio, weighted by sample size to penalise short histories.
    """

    formula: str
    generation: int
    n_periods: int
    search_sharpe: float
    holdout_sharpe: float | None
    sharpe: float
    evidence: float


def search_factors(
    bars: DataFrame,
    factor_values: DataFrame,
    prior_formulas: Collection[str] = (),
    top_n: int = 10,
    search: Search = Search(),
) -> list[Candidate]:
    """Return the ``top_n`` new formulas by long-short Sharpe ratio, best first.

    ``prior_formulas`` come from earlier searches and are rescored and ranked with the new ones.
    """
    bars = bars.where(IS_DAILY)
    custom_values = factor_values.where(f"{IS_DAILY} AND NOT {IS_BUILTIN}")
    next_returns = materialize(get_known_next_returns(bars))
    builtin_values = compute_wide_factors(bars).select(
        *BAR_KEY, F.array(*BUILTIN_NAMES).alias("values")
    )
    spreads = compute_spreads_from_arrays(
        builtin_values, BUILTIN_NAMES, next_returns, measure_groups(bars, TIME)
    )
    spreads = materialize(
        spreads.unionByName(compute_daily_spreads(custom_values, bars))
    )
    if not (holdout_start := search.holdout_from or _get_holdout_start(spreads)):
        return []
    is_in_sample = F.col("ts") < time_literal(holdout_start)
    _log_insufficient_history(spreads, is_in_sample)
    factor_scores = _compute_sharpe_ratios(spreads, is_in_sample).withColumn(
        "strength", F.abs("evidence")
    )
    shortest_name_first = [F.length("factor_name"), "factor_name"]
    deduplicated = keep_first(
        factor_scores, ["n_periods", "strength"], shortest_name_first
    )
    top_factors = deduplicated.orderBy(F.desc("strength"), "factor_name").take(
        search.ingredients
    )
    signs = {reference(row.factor_name): row.evidence > 0 for row in top_factors}
    terms = [
        f"{'+' if is_long else '-'} rank({name})" for name, is_long in signs.items()
    ]

    scorer = _FormulaScorer(
        bars, custom_values, next_returns, [*signs, *prior_formulas], is_in_sample
    )
    candidates = scorer(list(prior_formulas), 0)
    parents = [Blend(frozenset([term])) for term in terms[: search.beam]]
    for generation in range(1, search.generations + 1):
        blends = {
            child.formula: child
            for parent in parents
            for child in parent.offspring(terms)
        }
        scored = scorer(sorted(blends), generation)
        parents = [blends[candidate.formula] for candidate in scored[: search.beam]]
        candidates += [
            candidate for candidate in scored if candidate.formula not in prior_formulas
        ]
    return _rank_and_deduplicate(candidates)[:top_n]


def _get_holdout_start(spreads: DataFrame) -> datetime | None:
    """Return the first holdout day, if any. Only distinct days are collected to the driver."""
    days = sorted(
        day for (day,) in spreads.select(day_start("ts")).distinct().collect()
    )
    return days[int(IN_SAMPLE_FRACTION * len(days))] if days else None


def _log_insufficient_history(spreads: DataFrame, is_in_sample: Column) -> None:
    period_counts = spreads.groupBy("factor_name").agg(
        F.count_if(is_in_sample).alias("n_searched")
    )
    short_histories = period_counts.where(f"n_searched < {MIN_PERIODS}").orderBy(
        "factor_name"
    )
    for name, n_in_sample in short_histories.toLocalIterator():
        log.info(
            "%s is too young to score: %d days before the holdout", name, n_in_sample
        )


class _FormulaScorer:
    """Scores formulas, which may only reference the inputs set up at construction."""

    def __init__(
        self,
        bars: DataFrame,
        factor_values: DataFrame,
        next_returns: DataFrame,
        formulas: list[str],
        is_in_sample: Column,
    ):
        self._book = Workbook()
        self._is_searched = is_in_sample
        for formula in formulas:
            self._book.define(formula, formula)
        self._evaluator = Evaluator(self._book, bars, factor_values)
        self._outcomes = next_returns

    def __call__(self, formulas: list[str], generation: int) -> list[Candidate]:
        if not formulas:
            return []
        for formula in formulas:
            self._book.define(formula, formula)
        arrays = self._evaluator.arrays(formulas)
        spreads = compute_spreads_from_arrays(
            arrays, formulas, self._outcomes, self._evaluator.times
        )
        rows = _compute_sharpe_ratios(spreads, self._is_searched).collect()
        return _rank_and_deduplicate(
            Candidate(formula, generation, *scores) for formula, *scores in rows
        )


def _rank_and_deduplicate(candidates: Iterable[Candidate]) -> list[Candidate]:
    """Sort by descending evidence, keeping the shortest formula per ``(n_periods, evidence)``."""
    deduplicated = {}
    for candidate in sorted(
        candidates, key=lambda c: (-c.evidence, len(c.formula), c.formula)
    ):
        deduplicated.setdefault((candidate.n_periods, candidate.evidence), candidate)
    return list(deduplicated.values())


def _compute_sharpe_ratios(spreads: DataFrame, is_in_sample: Column) -> DataFrame:
    """Compute in-sample, holdout and overall Sharpe ratios, one row per scorable candidate."""
    return (
        spreads.withColumn("searched", is_in_sample)
        .groupBy("factor_name")
        .agg(
            F.count("*").alias("n_periods"),
            sharpe_ratio(F.expr("IF(searched, spread, NULL)")).alias("search_sharpe"),
            sharpe_ratio(F.expr("IF(searched, NULL, spread)")).alias("holdout_sharpe"),
            sharpe_ratio(F.col("spread")).alias("sharpe"),
            F.count_if("searched").alias("n_searched"),
        )
        .where(f"search_sharpe IS NOT NULL AND n_searched >= {MIN_PERIODS}")
        .withColumn("evidence", F.expr("round(search_sharpe * sqrt(n_searched), 6)"))
        .drop("n_searched")
    )
