"""Column expressions shared by the models.

All are built-in Spark expressions, so they compile into whole-stage code and
run on the executors; none is a Python UDF. With ANSI mode on (see
``sluice.session``) the parsing functions raise on malformed text, which is
how staging refuses bad input; the ``is_*`` predicates test the same rules
without raising, for pre-checks and quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE = "yyyy-MM-dd"

# Decimal number text: optional sign, digits, optional fraction, optional
# exponent. NaN, Infinity, empty text and thousands separators do not match.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A date written yyyy-MM-dd: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str = ISO_DATE) -> Column:
    """Text to date with a fixed pattern; malformed text raises under ANSI.

    A plain cast would accept partial dates such as ``2024-01``; the pattern
    does not.
    """
    return F.to_date(_col(c), fmt)


def is_iso_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd.

    NULL input gives NULL, so callers decide how NULL counts.
    """
    c = _col(c)
    return c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, ISO_DATE).isNotNull()


def parse_numeric(c: Column | str, precision: int = 28, scale: int = 6) -> Column:
    """Text to an exact decimal, blanks trimmed, exponent allowed.

    Extra fraction digits round half up. NULL stays NULL; text that is not a
    number raises under ANSI.
    """
    return F.trim(_col(c)).cast(T.DecimalType(precision, scale))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, trimmed of blanks, is a decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT_PATTERN)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(c), "month")


def cents_to_dollars(c: Column | str) -> Column:
    """Integer cents to dollars with two decimals, computed exactly.

    Dividing by the double ``100.0`` would give a binary fraction; this stays
    in decimals throughout.
    """
    cents = _col(c).cast(T.DecimalType(19, 0))
    return (cents / F.lit(100).cast(T.DecimalType(3, 0))).cast(T.DecimalType(19, 2))


def format_cursor(c: Column | str, default: str) -> Column:
    """A date as yyyy-MM-dd text, or the default when there is none."""
    return F.coalesce(F.date_format(_col(c), ISO_DATE), F.lit(default))


def json_field(c: Column | str, path: str, dtype: T.DataType | str) -> Column:
    """One scalar read from a JSON document; NULL when absent or unparsable."""
    return F.get_json_object(_col(c), path).try_cast(dtype)


def digits_to_long(c: Column | str) -> Column:
    """Text made only of decimal digits, as a bigint; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast(T.LongType()))


def scd_id(key: Column | str, updated_at: Column | str) -> Column:
    """Lower-case hex MD5 of the key text, ``|`` and the date written yyyy-MM-dd.

    NULL parts are written as empty text.
    """
    key_text = F.coalesce(_col(key).cast("string"), F.lit(""))
    updated_text = F.coalesce(F.date_format(_col(updated_at), ISO_DATE), F.lit(""))
    return F.md5(F.concat(key_text, F.lit("|"), updated_text))
