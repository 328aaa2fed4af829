"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor used by watermarks when a target is missing, empty or all NULL.
WATERMARK_FLOOR = "1900-01-01 00:00:00"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_dollars(cents: Column | str, precision: int = 18) -> Column:
    """Exact dollars from integer cents: 1999 becomes 19.99 as decimal(p, 2).

    The multiplication by the decimal literal 0.01 is exact, so results do not
    depend on partitioning or summation order. NULL stays NULL.
    """
    return (col_of(cents).cast(f"decimal({precision},0)") * F.lit(Decimal("0.01"))).cast(
        f"decimal({precision},2)"
    )


def parse_test_flag(flag: Column | str) -> Column:
    """Raw test-flag text to a boolean: 'true'/'false' in any letter case, else NULL."""
    text = F.lower(col_of(flag).cast("string"))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def is_real_order(flag: Column | str) -> Column:
    """True unless the test flag reads 'true' in any letter case; NULL is a real order.

    Works on the raw text flag and on the parsed boolean alike.
    """
    return ~F.lower(col_of(flag).cast("string")).eqNullSafe("true")


def ts_literal(ts: str) -> Column:
    """A zone-free timestamp literal from its ISO text.

    A Python datetime passed to ``lit`` would become a zoned timestamp and shift
    with the session time zone; casting the text does not.
    """
    return F.lit(str(ts)).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def next_midnight(ts: Column | str) -> Column:
    """00:00 of the day after the timestamp's calendar day."""
    return F.date_add(F.to_date(col_of(ts)), 1).cast("timestamp_ntz")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double, exact to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))
    return micros.cast("double") / F.lit(3_600_000_000.0)
