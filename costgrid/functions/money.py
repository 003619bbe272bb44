"""Amounts, unit rates and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_double(amount) -> Column:
    """An exact decimal amount (or sum) as a double, rounded once."""
    return _col(amount).cast("double")


def desk_divisor(desks) -> Column:
    """Desk total used as a divisor: a total of 0 counts as 1 desk."""
    d = _col(desks)
    return F.when(d == 0, F.lit(1.0)).otherwise(d)


def per_usf(amount, usf) -> Column:
    """Amount per usable square foot of the project."""
    return exact_double(amount) / _col(usf)


def per_desk(amount, desks) -> Column:
    """Amount per desk of the project."""
    return exact_double(amount) / desk_divisor(desks)


def implied_rate(initial, final) -> Column:
    """Initial over final sum when both are present and differ; else NULL.

    A revision line in a foreign currency carries its amount in both the
    original (initial) and the booked (final) currency, so their ratio is
    the exchange rate the line implies.
    """
    i, f = _col(initial), _col(final)
    return F.when(
        i.isNotNull() & f.isNotNull() & (i != f),
        F.try_divide(exact_double(i), exact_double(f)),
    )


def currency_code(label) -> Column:
    """ISO code of a currency label such as '£ GBP': its last three characters, untrimmed."""
    return F.right(_col(label), F.lit(3))


def convert_factor(implied, daily) -> Column:
    """Implied rate if present, else the daily rate, else 1."""
    return F.coalesce(_col(implied), _col(daily), F.lit(1.0))
