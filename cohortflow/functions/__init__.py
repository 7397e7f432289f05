"""Column expressions used across the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MODES = ("elapsed", "calendar")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column name quoted for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def gap_days(start, end, day_mode: str = "elapsed") -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL.

    ``elapsed`` counts complete 24-hour periods, truncated toward zero.
    ``calendar`` is the difference of the calendar dates.
    """
    start, end = _col(start), _col(end)
    if day_mode == "elapsed":
        return F.timestamp_diff("DAY", start, end)
    if day_mode == "calendar":
        return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    raise ValueError(f"day_mode must be one of {DAY_MODES}, got {day_mode!r}")


def within_horizon(gap, days: int) -> Column:
    """1 if the gap is below ``days`` (negative included), else 0 (NULL too)."""
    return F.when(_col(gap) < F.lit(days), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def as_timestamp(c) -> Column:
    """A DATE read as midnight of that day (zone-less)."""
    return _col(c).cast("timestamp_ntz")


def midpoint(low, high) -> Column:
    """``(low + high) / 2``; NULL if either end is NULL."""
    if isinstance(low, str) and isinstance(high, str):
        # One expression string: a single call to build, same plan.
        return F.expr(f"({quoted(low)} + {quoted(high)}) / 2.0")
    return (_col(low) + _col(high)) / F.lit(2.0)


def body_mass_index(weight_kg, height_cm) -> Column:
    """Weight over squared height in metres; NULL for a NULL or zero height."""
    metres = _col(height_cm) / F.lit(100.0)
    return F.try_divide(_col(weight_kg), F.nullif(metres * metres, F.lit(0.0)))


def prefix(c, sep: str = " - ") -> Column:
    """The text before the first ``sep``, or all of it; NULL stays NULL."""
    return F.substring_index(_col(c), sep, 1)


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Exact lookup in a fixed table; values outside it give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), _col(c))


def round_up(c) -> Column:
    """Smallest integer not below the value, as BIGINT."""
    return F.ceil(_col(c)).cast("bigint")


def format_edge(edge) -> str:
    """Print a bin edge as given: 25 stays 25, 18.5 stays 18.5."""
    if isinstance(edge, float) and edge.is_integer():
        return str(int(edge))
    return str(edge)


def bin_ranges(edges: Sequence) -> list[tuple]:
    """(lower, upper) of each range that ``edges`` cut the numbers into; a range
    holds its upper edge, and None is no limit."""
    limits = [None, *edges, None]
    return list(zip(limits, limits[1:]))


def range_name(lower, upper) -> str:
    """How a range is shown: ``<upper``, ``lower-upper`` or ``>lower``."""
    if lower is None:
        return "<" + format_edge(upper)
    if upper is None:
        return ">" + format_edge(lower)
    return format_edge(lower) + "-" + format_edge(upper)


def bin_index(c, edges: Sequence) -> Column:
    """Number of the range (see :func:`bin_ranges`) that holds the value; NULL stays NULL."""
    v = _col(c)
    above = [(v > F.lit(float(lower))).cast("int") for lower, _ in bin_ranges(edges)[1:]]
    return sum(above, F.when(v.isNotNull(), F.lit(0)))


def bin_label(index, edges: Sequence) -> Column:
    """Name of the range with the given number."""
    return F.element_at(F.array(*[F.lit(range_name(*r)) for r in bin_ranges(edges)]), _col(index) + F.lit(1))


def value_text(c, data_type=None) -> Column:
    """A value as text; whole floating-point numbers print without decimals."""
    v = _col(c)
    if data_type is not None and data_type.typeName() in ("double", "float"):
        return F.when(
            (v == F.rint(v)) & (F.abs(v) < F.lit(1e37)),
            v.cast("decimal(38,0)").cast("string"),
        ).otherwise(v.cast("string"))
    return v.cast("string")
