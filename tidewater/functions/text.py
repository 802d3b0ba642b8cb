"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c, unknown: str = "unknown") -> Column:
    """Trim surrounding spaces and lower-case; NULL becomes ``unknown``."""
    return F.coalesce(F.lower(F.trim(_col(c))), F.lit(unknown))


def decimal_text(c) -> Column:
    """Plain decimal text of a decimal column without trailing zeros (``14.5900`` -> ``14.59``)."""
    s = _col(c).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    return F.when(s.contains("."), stripped).otherwise(s)


def with_exact_product(df: DataFrame, into: str, amount: str, scale: int, factor: str) -> DataFrame:
    """Add ``into``: the column ``amount``, a decimal with ``scale`` places, times the decimal number
    in the text column ``factor``, as exact text.

    The text may have any number of places. Both are multiplied as whole numbers, so nothing is
    rounded; a product of more than 38 digits is an error. Text that is no number gives NULL.
    """
    # Every step is a column of its own, which keeps the generated code small.
    text = F.trim(F.col(factor))
    steps = {
        "__text": F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), text)
        .otherwise(text.try_cast("decimal(38,18)").cast("string")),
        "__plain": F.regexp_replace("__text", "(?<=[.][0-9]{0,99})0+$", ""),
        "__behind": F.length("__plain") - F.length(F.regexp_replace("__plain", "[.][0-9]*$", "")),
        "__product": F.try_multiply((F.col(amount) * F.lit(10 ** scale)).cast("decimal(20,0)"),
                                    F.regexp_replace("__plain", "[.]", "").try_cast("decimal(38,0)")),
        "__digits": F.when(F.col("__product").isNotNull(), F.abs("__product").cast("string")).when(
            F.col(amount).isNotNull() & F.col("__plain").isNotNull(),
            F.raise_error(F.concat(F.lit("a product with more than 38 digits: "), text)).cast("string")),
        "__places": F.greatest(F.col("__behind") - 1, F.lit(0)) + scale,
        "__shown": F.lpad("__digits", F.greatest(F.length("__digits"), F.col("__places") + 1), F.lit("0")),
        into: F.concat(F.when(F.col("__product") < 0, "-").otherwise(""), F.regexp_replace(
            F.expr("concat(left(__shown, length(__shown) - __places), '.', right(__shown, __places))"), "[.]?0*$", "")),
    }
    for name, value in steps.items():
        df = df.withColumn(name, value)
    return df.drop(*[name for name in steps if name != into])
