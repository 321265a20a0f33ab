"""Order-independent sums of money.

Double addition depends on the order in which partial sums meet, and shuffle
fetch order varies between runs, so a plain ``sum`` of doubles can change in the
last bit from one rerun to the next. ``exact_sum`` splits every term into whole
units and billionths, sums both as decimals (exact, so any order gives the same
total) and converts back once. Terms from 1e27 on, which have no fraction left, and
non-finite ones are added as doubles in sorted order, so they neither overflow the
decimals nor depend on their order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1_000_000_000
_LARGE = 1e27


def money_parts(c: Column) -> tuple[Column, Column, Column]:
    """A term split for exact summing: (whole units, billionths, odd value).

    The first two are ``decimal(38,0)`` and null for odd terms, those that are NaN,
    infinite or at least 1e27 in size; the third is the term itself if it is odd.
    """
    plain = F.abs(c) < F.lit(_LARGE)
    whole = F.when(plain, c).cast("decimal(38,0)")
    frac = F.round((F.when(plain, c) - whole.cast("double")) * F.lit(float(_SCALE))).cast(
        "decimal(38,0)"
    )
    return whole, frac, F.when(~plain, c)


def from_parts(units: Column, billionths: Column, odd: Column) -> Column:
    """The double total from summed parts; null if there was no term."""
    exact = units.cast("double") + billionths.cast("double") / F.lit(float(_SCALE))
    return F.coalesce(odd + exact, odd, exact) + F.lit(0.0)


def _sorted_sum(c: Column) -> Column:
    """Sum in ascending order; null without terms. Only for terms that are rare."""
    terms = F.sort_array(F.collect_list(c))
    return F.when(F.size(terms) > 0, F.aggregate(terms, F.lit(0.0), lambda total, x: total + x))


def exact_sum(c: Column) -> Column:
    whole, frac, odd = money_parts(c)
    return from_parts(F.sum(whole), F.sum(frac), _sorted_sum(odd))


def sum_of_parts(units: str, billionths: str, odd: str) -> Column:
    """``exact_sum`` of terms that were already summed into parts per group."""
    return from_parts(F.sum(units), F.sum(billionths), _sorted_sum(F.col(odd)))
