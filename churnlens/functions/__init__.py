"""Column expressions shared by the operators; all run inside the JVM."""

from churnlens.functions.columns import (
    CANCELLATION_PREFIX,
    day_of,
    id_form,
    is_cancellation,
    is_missing,
    nan_to_null,
    parse_customer_id,
    positive,
)

__all__ = [
    "CANCELLATION_PREFIX",
    "day_of",
    "id_form",
    "is_cancellation",
    "is_missing",
    "nan_to_null",
    "parse_customer_id",
    "positive",
]
