"""Score rows against their cohort, such as players against their season.

Each category yields a z-score and a normalised score ``n``: the z-score divided by the cohort's
maximum absolute z-score, so that no single category can dominate a total. Null measures are treated
as zero. A category's scores are undefined in a cohort where it has zero variance.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.joins import Lookup

# Values closer than this are treated as equal; their standard deviation would be rounding noise.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Category:
    """A scoring category whose values are read from ``column``.

    If ``attempts`` is set, the column is a success rate and is scored by its impact:
    ``(rate - cohort mean rate) * attempts``, so a good rate counts more at high volume.
    """

    name: str
    column: str
    attempts: str | None = None
    lower_is_better: bool = False

    @property
    def sign(self) -> int:
        return -1 if self.lower_is_better else 1

    @property
    def impact(self) -> str:
        return f"{self.name}_impact"


def cohort_moments(
    df: DataFrame, cohort: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Compute ``row_count`` and each column's ``_avg``, ``_sd``, ``_min`` and ``_max`` per cohort.

    ``_sd`` is the sample standard deviation: null for one row, and exactly 0 for equal values.
    ``df`` may be a streaming DataFrame.
    """
    statistics = ["count(*) AS row_count"]
    for column in columns:
        x = _coalesce_zero(column)
        statistics += [
            f"avg({x}) AS {column}_avg",
            f"stddev_samp({x}) * int(min({x}) < max({x})) AS {column}_sd",
            f"min({x}) AS {column}_min",
            f"max({x}) AS {column}_max",
        ]
    return df.groupBy(*cohort).agg(*map(expr, statistics))


class Baseline:
    """Per-cohort statistics of ``pool``, against which any rows can be scored.

    Usually the scored rows are the pool itself. They may also be a superset or a stream; rows whose
    cohort is missing from the pool get null totals. Undefined scores are null and add nothing to
    the totals. With ``undefined_as_nan`` they are NaN instead, which propagates to the totals.

    Statistics are aggregated and joined back rather than computed over a window, so no cohort has
    to fit in one task. They are computed lazily on first use.
    """

    def __init__(
        self,
        pool: DataFrame,
        cohort: Sequence[str],
        categories: Sequence[Category],
        undefined_as_nan: bool = False,
    ):
        self._pool = pool
        self._cohort = list(cohort)
        self._categories = list(categories)
        self._rates = [category for category in categories if category.attempts]
        self._counts = [category for category in categories if not category.attempts]
        self._undefined = "double('NaN')" if undefined_as_nan else "NULL"

    def with_value(self, df: DataFrame) -> DataFrame:
        """Add ``z_total`` and the other columns that need only one pass over the pool.

        These are ``cohort_rows``, each rate's ``<name>_impact``, and ``z_<name>`` and ``n_<name>``
        for the other categories. ``z_total`` sums those z-scores and the unstandardised impacts,
        which are measured in successes above average.
        """
        impacts = [
            f"if(_{rate.column}_spread IS NULL, 0D, ({_coalesce_zero(rate.column)} - "
            f"_{rate.column}_centre) * {_coalesce_zero(rate.attempts)}) AS {rate.impact}"
            for rate in self._rates
        ]
        scales = self._measure_scales
        scored = self._standardise(
            df, scales, {c: c.column for c in self._counts}, impacts
        )
        terms = [
            f"{c.sign} * {c.impact}" if c.attempts else f"z_{c.name}"
            for c in self._categories
        ]
        return scored.selectExpr("*", f"{_total_score_sql(terms)} AS z_total")

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add all scores: those of :meth:`with_value`, z and n of the impacts, and two more totals.

        ``z_sum`` sums every category's z-score and ``n_total`` every normalised score. Impacts
        depend on the mean rate, so their statistics need a second, narrow pass over the pool.
        """
        scored = self._standardise(
            self.with_value(df), self._impact_scales, {c: c.impact for c in self._rates}
        )
        return scored.selectExpr(
            "*",
            f"{_total_score_sql(f'z_{c.name}' for c in self._categories)} AS z_sum",
            f"{_total_score_sql(f'n_{c.name}' for c in self._categories)} AS n_total",
        )

    @cached_property
    def _measure_scales(self) -> Lookup:
        columns = list(dict.fromkeys(category.column for category in self._categories))
        return self._scales(self._pool, columns, "row_count AS cohort_rows")

    @cached_property
    def _impact_scales(self) -> Lookup:
        return self._scales(
            self.with_value(self._pool), [rate.impact for rate in self._rates]
        )

    def _scales(self, df: DataFrame, columns: list[str], *extra_exprs: str) -> Lookup:
        """Build a per-cohort lookup of each column's mean, stddev (null if undefined), max |z|."""
        scales = []
        for x in columns:
            is_valid = (
                f"{x}_max - {x}_min >= {TOLERANCE} AND {x}_sd < double('Infinity')"
            )
            stddev = f"if({is_valid}, {x}_sd, NULL)"
            scales += [
                f"{x}_avg AS _{x}_centre",
                f"{stddev} AS _{x}_spread",
                f"greatest({x}_max - {x}_avg, {x}_avg - {x}_min) / {stddev} AS _{x}_reach",
            ]
        moments = cohort_moments(df, self._cohort, columns)
        return Lookup(
            moments.selectExpr(*self._cohort, *extra_exprs, *scales), self._cohort
        )

    def _standardise(
        self,
        df: DataFrame,
        scales: Lookup,
        input_cols: Mapping[Category, str],
        extra_exprs: Sequence[str] = (),
    ) -> DataFrame:
        scores = []
        for category, x in input_cols.items():
            z = f"{category.sign} * ({_coalesce_zero(x)} - _{x}_centre) / _{x}_spread"
            scores += [
                f"coalesce({z}, {self._undefined}) AS z_{category.name}",
                f"coalesce({z} / _{x}_reach, {self._undefined}) AS n_{category.name}",
            ]
        temp_cols = set(scales.table.columns) - {*self._cohort, "cohort_rows"}
        return scales.attach(df).selectExpr("*", *extra_exprs, *scores).drop(*temp_cols)


def _coalesce_zero(column: str) -> str:
    return f"coalesce({column}, 0D)"


def _total_score_sql(terms: Iterable[str]) -> str:
    return f"if(cohort_rows IS NULL, NULL, {' + '.join(map(_coalesce_zero, terms))})"
