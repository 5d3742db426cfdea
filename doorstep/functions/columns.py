"""Scalar column expressions.

Money is exact: prices are DECIMAL(10,2), quantities DECIMAL(9,3) and
percent discounts DECIMAL(5,2).  A discount becomes a DECIMAL(7,4) factor so
that ``quantity * price * factor * factor`` is an exact DECIMAL(37,13) and
fits Spark's 38-digit limit without losing scale.  Results are rounded once,
half away from zero, where a report asks for cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

# Cancellation reasons that count as the service's fault, compared exactly:
# "application error" and "payment problems".
SERVICE_SIDE_REASONS = ("Ошибка приложения", "Проблемы с оплатой")

# Separator between the parts of a store or delivery address.
ADDRESS_SEPARATOR = ", "

# A courier time text is readable when it is exactly 'YYYY-MM-DD HH:MM:SS',
# with a space or 'T' in the middle and an optional fraction of 1-6 digits.
READABLE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

PERCENT_FACTOR = DecimalType(7, 4)
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Float NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def typed_decimal(c: Column | str, dtype: DecimalType) -> Column:
    """Double to an exact decimal, rounded half away from zero; NaN and overflow give NULL."""
    return nan_to_null(c).try_cast(dtype)


def typed_id(c: Column | str) -> Column:
    """64-bit id to INT; an id outside the 32-bit range gives NULL."""
    return _col(c).try_cast(IntegerType())


def is_readable_time(text: Column | str) -> Column:
    return _col(text).rlike(READABLE_TIME)


def parse_event_time(text: Column | str) -> Column:
    """Courier time text to TIMESTAMP_NTZ; '' and unreadable or invalid text give NULL."""
    text = _col(text)
    return F.when(is_readable_time(text), text.try_cast("timestamp_ntz"))


def address_part(text: Column | str, n: int) -> Column:
    """The n-th (1-based) piece of an address split on ', ', untrimmed; NULL if missing."""
    return F.try_element_at(F.split(_col(text), ADDRESS_SEPARATOR), F.lit(n))


def delivery_city(address_text: Column | str) -> Column:
    """Delivery address up to its first ', ', or the whole text when there is none."""
    return F.substring_index(_col(address_text), ADDRESS_SEPARATOR, 1)


def to_midnight(ts: Column | str) -> Column:
    """Cut a timestamp to midnight of its own date, keeping TIMESTAMP_NTZ.

    Going through the date keeps the computation on the wall clock, free of
    the session time zone.
    """
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def wall_clock(moment) -> Column:
    """A Python datetime as a TIMESTAMP_NTZ literal with the same wall-clock reading."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def to_day(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def calendar_parts(d: Column | str) -> dict[str, Column]:
    d = _col(d)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def week_in_month(d: Column | str) -> Column:
    """Week of the month counted from the 1st: days 1-7 are week 1, 29-31 week 5."""
    return (F.floor((F.dayofmonth(_col(d)) - 1) / 7) + 1).cast("int")


def first_of_month(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def zero_if_null(c: Column | str, dtype: DataType) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(dtype))


def net_quantity(q: Column | str, cq: Column | str) -> Column:
    """max(q - cq, 0) with NULL quantities read as 0, as DECIMAL(10,3)."""
    qd = DecimalType(9, 3)
    diff = zero_if_null(q, qd) - zero_if_null(cq, qd)
    return F.greatest(diff, F.lit(0).cast(DecimalType(10, 3))).cast(DecimalType(10, 3))


def percent_factor(p: Column | str) -> Column:
    """1 - p/100 as an exact DECIMAL(7,4); a NULL discount reads as 0."""
    p = zero_if_null(p, DecimalType(5, 2))
    return ((F.lit(Decimal("100")) - p) * F.lit(Decimal("0.01"))).cast(PERCENT_FACTOR)


def apply_percent(x: Column | str, p: Column | str) -> Column:
    """x * (1 - p/100), exact."""
    return _col(x) * percent_factor(p)


def replacement_id(c: Column | str) -> Column:
    """The replacement item id, or NULL when there is none (NULL or 0 mean none)."""
    c = _col(c)
    return F.when(c != 0, c)


def exact_money(c: Column) -> Column:
    return c.cast(DecimalType(38, 13))


def round_half_up(c: Column | str, scale: int = 2, dtype: DataType | None = None) -> Column:
    """Round a decimal half away from zero; optionally cast to the output type."""
    r = F.round(_col(c), scale)
    return r.cast(dtype) if dtype is not None else r


def safe_money_ratio(total: Column | str, count: Column | str, dtype: DataType) -> Column:
    """total / count rounded to cents, 0 when count is 0 or NULL.

    The total is narrowed to DECIMAL(28,13) before dividing so the quotient
    keeps 23 decimals and rounding to cents is exact.
    """
    total, count = _col(total), _col(count)
    quotient = total.cast(DecimalType(28, 13)) / count.cast(DecimalType(20, 0))
    return F.when(F.coalesce(count, F.lit(0)) == 0, F.lit(0).cast(dtype)).otherwise(
        F.round(quotient, 2).cast(dtype)
    )
