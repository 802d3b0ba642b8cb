"""Registering Python scalar functions for SQL, on the Arrow-batched path.

Built-in expressions are always preferred; when logic genuinely needs Python, the
function is registered with ``useArrow=True`` so rows cross to Python in Arrow batches
rather than one at a time. NULL inputs pass through as NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def python_udf(spark: SparkSession, name: str, fn: Callable, returns: DataType | str):
    """Register ``fn`` as SQL function ``name`` and return the Column-level UDF."""
    def guarded(*args):
        return None if any(a is None for a in args) else fn(*args)

    udf = F.udf(guarded, returns, useArrow=True)
    spark.udf.register(name, udf)
    return udf
