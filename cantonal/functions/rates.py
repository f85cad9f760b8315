"""Per-capita rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_INHABITANTS = 10000


def per_capita(amount: Column, population: Column, per: int = PER_INHABITANTS) -> Column:
    """``amount * per / population`` as double; null when the population is 0 or null."""
    return F.try_divide(amount.cast("double") * F.lit(float(per)), population.cast("double"))


def rates_array(columns: list[str], population: str, per: int = PER_INHABITANTS) -> Column:
    """The per-capita rates of ``columns``, in that order, as array<double>."""
    return F.array(*[per_capita(F.col(c), F.col(population), per) for c in columns])
