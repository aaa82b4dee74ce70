"""Numeric expressions: exact decimals from doubles, rounding, ratios, bands."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

# Precision used when a double measure is read as an exact decimal: a double has up to 17
# significant digits, so 17 places keep every amount from 1 up. Sums and means of such
# decimals keep these places, and 17 digits before the point.
EXACT = DecimalType(34, 17)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(c: ColumnOrName, dtype: DecimalType = EXACT) -> Column:
    """A double read as the decimal of its shortest text (0.1 stays 0.1, not 0.1000000000000000055)."""
    return _col(c).cast("string").try_cast(dtype)


def round_half_up(c: ColumnOrName, places: int, dtype: str | None = None) -> Column:
    """Round half up (away from zero) a decimal value; optionally cast to ``dtype``."""
    out = F.round(_col(c), places)
    return out.cast(dtype) if dtype else out


def line_amount(qty: ColumnOrName, price: ColumnOrName, dtype: str = "decimal(12,2)") -> Column:
    """Quantity times decimal unit price, rounded half up to cents."""
    return F.round(_col(qty).cast("decimal(12,0)") * _col(price), 2).cast(dtype)


def safe_ratio(num: ColumnOrName, den: ColumnOrName, on_zero: Column | None = None) -> Column:
    """``num / den`` that never raises: NULL (or ``on_zero``) for a zero or NULL divisor."""
    q = F.try_divide(_col(num), _col(den))
    if on_zero is None:
        return q
    return F.when(_col(den) == 0, on_zero).otherwise(q)


def band(c: ColumnOrName, bounds: list[tuple[float, str]], last: str) -> Column:
    """Label by the first strict upper bound that the value is below; NULL falls in ``last``."""
    c = _col(c)
    expr = None
    for bound, label in bounds:
        expr = F.when(c < bound, label) if expr is None else expr.when(c < bound, label)
    return expr.otherwise(last)
