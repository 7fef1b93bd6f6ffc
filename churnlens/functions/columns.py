"""Column expressions for raw invoice data.

Every helper returns a ``Column`` built from Spark SQL functions, so it stays
inside whole-stage code generation and is pushed down where Spark can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice numbers that start with this upper-case letter are cancellations.
CANCELLATION_PREFIX = "C"

# Value forms of identifier text: digits only, digits '.' digits, anything else. A final line break counts as text.
INT_FORM = r"^[0-9]+\z"
FLOAT_FORM = r"^[0-9]+\.[0-9]+\z"
# A customer number parses when the whole text is a decimal number.
DECIMAL_NUMBER = r"^[0-9]+(\.[0-9]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str, data_type: str) -> Column:
    """Null, or NaN for floating-point columns; empty text is not missing."""
    c = _col(c)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def positive(c: Column | str) -> Column:
    """True only for values above zero; null and NaN are never positive."""
    c = _col(c)
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


def is_cancellation(invoice: Column | str) -> Column:
    """Invoice text starting with upper-case 'C'; a null invoice is not one."""
    return F.coalesce(_col(invoice).startswith(CANCELLATION_PREFIX), F.lit(False))


def parse_customer_id(text: Column | str) -> Column:
    """Customer number text as bigint.

    ``'20017'`` and ``'20017.0'`` both give 20017. Text that is not a decimal
    number (empty, ``'guest'``, ``'N/A'``) and null give null. A number with a
    nonzero fraction is a data error and fails the job.
    """
    t = _col(text)
    whole = F.regexp_extract(t, r"^([0-9]+)", 1)
    fraction = F.regexp_extract(t, r"\.([0-9]*)\z", 1)
    bad = F.raise_error(F.concat(F.lit("customer number with a fraction: "), t))
    return F.when(
        t.rlike(DECIMAL_NUMBER),
        F.when(fraction.rlike(r"^0*\z"), whole.cast("bigint")).otherwise(bad.cast("bigint")),
    )


def id_form(text: Column | str) -> Column:
    """'null', 'int', 'float' or 'str': the form of an identifier's text."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t.rlike(INT_FORM), F.lit("int"))
        .when(t.rlike(FLOAT_FORM), F.lit("float"))
        .otherwise(F.lit("str"))
    )


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp (time of day dropped)."""
    return F.to_date(_col(ts))
