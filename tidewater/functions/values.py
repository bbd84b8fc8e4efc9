"""Scalar functions for keys, partition values, dates and lenient numbers.

All of them are independent of the session time zone: event times are
epoch seconds and dates are calendar dates in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import MONEY

_SECONDS_PER_DAY = 86400
_MICROS_PER_DAY = 86_400_000_000
_EPOCH_TEXT = r"^-?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_key(first: Column | str, second: Column | str) -> Column:
    """``first#second`` as text; NULL when either part is NULL."""
    return F.concat(_col(first).cast("string"), F.lit("#"), _col(second).cast("string"))


def epoch_seconds(text: Column | str) -> Column:
    """Whole epoch seconds from text made of an optional minus sign and digits."""
    t = _col(text).cast("string")
    return F.when(t.rlike(_EPOCH_TEXT), t.try_cast("bigint"))


def _utc_date_and_second(seconds: Column) -> tuple[Column, Column]:
    second_of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
    days = F.try_divide(F.try_subtract(seconds, second_of_day), F.lit(_SECONDS_PER_DAY))
    date = F.date_from_unix_date(days.try_cast("int"))
    return date, second_of_day


def epoch_to_datetime(text: Column | str) -> Column:
    """Epoch-second text as ``yyyy-MM-dd HH:mm:ss`` in UTC, NULL if not whole seconds."""
    date, second = _utc_date_and_second(epoch_seconds(text))
    hms = F.format_string("%02d:%02d:%02d", (second / 3600).cast("int"),
                          ((second % 3600) / 60).cast("int"), (second % 60).cast("int"))
    return F.when(date.isNotNull(), F.concat(date.cast("string"), F.lit(" "), hms))


def day_hour(text: Column | str) -> tuple[Column, Column]:
    """Unpadded day-of-month and hour (UTC) of epoch-second text."""
    date, second = _utc_date_and_second(epoch_seconds(text))
    day = F.dayofmonth(date).cast("string")
    hour = F.when(date.isNotNull(), (second / 3600).cast("int").cast("string"))
    return day, hour


def year_month(date: Column | str) -> tuple[Column, Column]:
    """Unpadded year and month texts of a date (March gives '3')."""
    d = _col(date)
    return F.year(d).cast("string"), F.month(d).cast("string")


def partition_path(year: Column | str, month: Column | str) -> Column:
    """``year=Y/month=M`` as an ordinary text column; NULL if either part is NULL."""
    return F.concat(F.lit("year="), _col(year), F.lit("/month="), _col(month))


def cast_date(value: Column | str, data_type: T.DataType) -> Column:
    """Calendar date in UTC of a value of any type.

    Dates pass unchanged; instants give their UTC date (time of day dropped);
    text must be yyyy-MM-dd; anything unreadable is NULL.
    """
    v = _col(value)
    if isinstance(data_type, T.DateType):
        return v
    if isinstance(data_type, T.TimestampType):
        micros = F.unix_micros(v)
        days = F.try_divide(F.try_subtract(micros, F.pmod(micros, F.lit(_MICROS_PER_DAY))),
                            F.lit(_MICROS_PER_DAY))
        return F.date_from_unix_date(days.try_cast("int"))
    if isinstance(data_type, T.TimestampNTZType):
        return F.to_date(v)
    if isinstance(data_type, T.StringType):
        return F.when(v.rlike(_ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))
    return v.try_cast("date")


def decimal_money(value: Column | str) -> Column:
    """A typed numeric value as decimal(38,10), rounded half away from zero."""
    return _col(value).try_cast(MONEY)


def _stripped(text: Column | str) -> Column:
    return F.regexp_replace(_col(text).cast("string"), _EDGE_SPACE, "")


def lenient_number(text: Column | str) -> Column:
    """Text read as a decimal number converted to double; NULL if not a number."""
    t = _stripped(text)
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast("double"))


def lenient_decimal(text: Column | str, data_type: str = "decimal(30,10)") -> Column:
    """Text read as an exact decimal number; NULL if not a number."""
    t = _stripped(text)
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast(data_type))


def lenient_add(left: Column | str, right: Column | str) -> Column:
    """``left + right`` with both sides read as numbers; NULL when either is not one."""
    return lenient_number(left) + lenient_number(right)


def plain_double_text(value: Column | str) -> Column:
    """A double as plain decimal text with at least one fractional digit ('43.0', '8.5')."""
    v = _col(value)
    shortest = v.cast("string")
    widened = v.try_cast("decimal(38,12)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(widened, "0+$", ""), r"\.$", ".0")
    return F.when(shortest.contains("E") & widened.isNotNull(), trimmed).otherwise(shortest)
