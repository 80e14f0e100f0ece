"""Exact money arithmetic.

Amounts are ``decimal(18,2)`` (hundredths).  Discount and VAT formulas work on
scaled integers and truncate toward zero (``div``) or round half away from
zero at fixed points, so every step is written explicitly here.  Products are
formed in ``decimal(38,0)`` so that ``base × share × rate`` cannot overflow a
long under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def money(col: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Cast to a fixed-point money type."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")


def to_units(col: Column, scale: int) -> Column:
    """Decimal amount → integer count of ``10^-scale`` units (exact)."""
    return (col * F.lit(10 ** scale)).cast(WIDE)


def from_units(col: Column, scale: int, precision: int = 18) -> Column:
    """Integer units → signed decimal with ``scale`` places."""
    return (col.cast(WIDE) / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def div(a: Column, b: Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    bb = F.lit(b) if isinstance(b, int) else b
    return F.call_function("div", a.cast(WIDE), bb.cast(WIDE))


def round_half_away(col: Column, places: int) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(col, places)


def scaled_money(units: Column, scale: int, to_scale: int | None = None) -> Column:
    """Integer units at ``scale`` places → decimal, optionally rounded half away
    from zero to ``to_scale`` places (thousandths → hundredths)."""
    value = from_units(units, scale)
    if to_scale is None or to_scale >= scale:
        return value
    return round_half_away(value, to_scale).cast(f"decimal(18,{to_scale})")


def nz(col: Column | str) -> Column:
    """Null counts as zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast("decimal(18,2)"))


def vat_percentage(rate: Column) -> Column:
    """Move the point two places: 0.175 → 17.5."""
    return rate * F.lit(100)
