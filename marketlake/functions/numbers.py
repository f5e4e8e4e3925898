"""Numeric expressions: missing-value tests, checked whole numbers and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(col: Column, data_type=None) -> Column:
    """True where the value is null or, for floating-point columns, NaN."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_positive(col: Column) -> Column:
    """Strictly above zero and not NaN (Spark orders NaN above every number)."""
    return (col > F.lit(0)) & ~F.isnan(col)


def whole_long(value: Column | str, what: str = "volume") -> Column:
    """A whole-valued double as a long. Null and NaN give null; a fraction fails the job."""
    value = F.col(value) if isinstance(value, str) else value
    message = F.concat(F.lit(f"{what} is not a whole number: "), value.cast("string"))
    return (
        F.when(value.isNull() | F.isnan(value), F.lit(None).cast("long"))
        .when((value % F.lit(1.0)) != F.lit(0.0), F.raise_error(message).cast("long"))
        .otherwise(value.cast("long"))
    )


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero, on the shortest decimal text of the double."""
    return F.round(col, places)
