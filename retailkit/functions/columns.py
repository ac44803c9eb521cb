"""Column expressions shared by the analyses.

Every function returns a ``Column`` built from Spark's built-in functions, so
the expressions stay inside whole-stage code generation and never call Python
per row.  Arguments may be column names or ``Column`` objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text dates of raw order lines: month/day/year hour:minute, each part padded or not.
ORDER_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def is_null_or_blank(c) -> Column:
    """True for NULL or exactly '' (no trimming, so ' ' is not blank)."""
    c = as_col(c)
    return c.isNull() | (c == F.lit(""))


def parse_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Trim spaces and read decimal text; malformed text becomes NULL.

    Text is cast to a decimal of the requested precision and scale, rounding
    half away from zero where the text has more decimals.
    """
    return F.trim(as_col(c)).try_cast(f"decimal({precision},{scale})")


def parse_whole_number(c) -> Column:
    """Trim spaces and read a whole number ('35.0' gives 35); other text is NULL.

    The text goes through a decimal first so that '35.0' is accepted; values
    with a non-zero fraction or outside the bigint range become NULL.
    """
    d = F.trim(as_col(c)).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def parse_month_day_year(c) -> Column:
    """Parse 'M/d/yyyy H:mm' text, padded or not, into ``timestamp_ntz``.

    Impossible dates ('2/30/2004 0:00'), other layouts (ISO text) and blanks
    give NULL.  The result is wall-clock time and does not depend on the
    session time zone.
    """
    c = as_col(c)
    parts = F.split(c, "[/ :]")
    return F.when(
        c.rlike(ORDER_DATE_PATTERN),
        F.try_make_timestamp_ntz(
            parts[2].cast("int"),
            parts[0].cast("int"),
            parts[1].cast("int"),
            parts[3].cast("int"),
            parts[4].cast("int"),
            F.lit(0),
        ),
    )


def split_field(c, sep: str, n: int) -> Column:
    """The n-th (1-based) field of text split at every ``sep``; '' when absent."""
    return F.split_part(as_col(c), F.lit(sep), F.lit(n))


def month_label(c) -> Column:
    """'yyyy-MM' text of a timestamp or date."""
    return F.date_format(as_col(c), "yyyy-MM")


def month_start(c) -> Column:
    """First instant of the month, as ``timestamp_ntz`` (time-zone free)."""
    return F.trunc(F.to_date(as_col(c)), "month").cast("timestamp_ntz")


def day_start(c) -> Column:
    """Midnight of the day, as ``timestamp_ntz`` (time-zone free)."""
    return F.to_date(as_col(c)).cast("timestamp_ntz")


def month_number_since(c, first) -> Column:
    """1-based calendar-month distance from ``first`` to ``c`` (31 Jan to 1 Feb is 2)."""
    c, first = as_col(c), as_col(first)
    return (F.year(c) - F.year(first)) * 12 + (F.month(c) - F.month(first)) + 1


def round_half_up(c, scale: int = 2) -> Column:
    """Round half away from zero; exact for decimal input."""
    return F.round(as_col(c), scale)


def narrow_money(c) -> Column:
    """Narrow a money value before dividing, so the quotient keeps 18 decimals.

    Dividing two ``decimal(38,2)`` values would keep only six decimals and
    round twice; ``decimal(20,2)`` operands give an exact enough quotient.
    """
    return as_col(c).cast("decimal(20,2)")


def percent_label(value, scale: int = 2) -> Column:
    """Number rounded to two decimals, then '%': '50.00%', '-20.00%'."""
    return F.concat(
        round_half_up(as_col(value), scale).cast(f"decimal(38,{scale})").cast("string"),
        F.lit("%"),
    )


def safe_ratio(num, den, scale: int = 2) -> Column:
    """num / den rounded half away from zero; 0 when den is 0, NULL when NULL."""
    num, den = as_col(num), as_col(den)
    return F.when(den == 0, F.lit(0).cast(f"decimal(38,{scale})")).otherwise(
        round_half_up(F.try_divide(narrow_money(num), narrow_money(den)), scale).cast(
            f"decimal(38,{scale})"
        )
    )


def days_since(c, as_of) -> Column:
    """Whole days from a date (or timestamp) ``c`` to the date ``as_of`` ('yyyy-MM-dd')."""
    return F.datediff(F.lit(as_of).cast("date"), F.to_date(as_col(c)))
