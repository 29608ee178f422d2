"""Column expressions for numbers: NaN handling and parsing of lab text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with '.' as separator, optional sign and exponent: '34', '-0.5',
# '.5', '1e3'. Decimal commas, limits such as '<0,02' and words do not match.
_NUMBER = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"^{_NUMBER}$"


def null_double() -> Column:
    """A typed NULL double literal."""
    return F.lit(None).cast("double")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """``c`` with NaN turned into NULL, so aggregates skip both."""
    return F.nanvl(col_of(c), null_double())


def is_present(c: str | Column) -> Column:
    """True when ``c`` is neither NULL nor NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def strip_blanks(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_lab_number(c: str | Column, words: Sequence[str] = ("NaN",)) -> Column:
    """Parse lab text to a double.

    Surrounding blanks are ignored; plain or scientific notation with '.' becomes the
    number; the exact text 'NaN' becomes NaN; anything else (empty, 'n/a', '3,9',
    '<0,02') and NULL become NULL. ``words`` lists the texts that count as numbers, of
    'NaN', 'Infinity' and '-Infinity'.
    """
    # One match and one cast, which ignores the same blanks: wide exports parse dozens of cells a row.
    x = col_of(c)
    return F.when(x.rlike(rf"^\s*(?:{_NUMBER}|{'|'.join(words)})\s*$"), x.try_cast("double"))


def lab_cell_status(c: str | Column) -> Column:
    """Classify a lab text cell: 'null', 'nan', 'number' or 'unreadable'."""
    x = col_of(c)
    t = strip_blanks(x)
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(t == F.lit("NaN"), F.lit("nan"))
        .when(t.rlike(NUMBER_PATTERN), F.lit("number"))
        .otherwise(F.lit("unreadable"))
    )
