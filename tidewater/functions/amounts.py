"""Summing money held as doubles without order-dependent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(c, scale: int = 10) -> Column:
    """Sum of a double column computed exactly in ``decimal(38, scale)``, returned as double.

    Floating-point addition depends on the order rows meet, which differs between runs and
    partitionings; decimal addition does not, so the total is the same however the data is
    split, and it is rounded to double once. NULLs are ignored; all-NULL gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(f"decimal(38,{scale})")).cast("double")
