"""Tag-based column masking.

Column tags come from a tag table (one row per tag set on a column). A column
shows its value only if every tag value on it is visible to one of the active roles;
otherwise it holds the mask text, also in place of NULL. The tags of one table's columns
are a handful of rows (bounded by its column count), so they are read to the driver to
build one projection; the data itself is only ever projected, never collected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASK = "***MASKED***"
LOG = logging.getLogger(__name__)

# Which active roles may see each allowed tag value.
DEFAULT_POLICY: Mapping[str, frozenset[str]] = {
    "low": frozenset({"ROLE_LOW", "ROLE_HIGH"}),
    "high": frozenset({"ROLE_HIGH"}),
}


def column_tags(tag_refs: DataFrame, table: str, tag_name: str) -> DataFrame:
    """The (column_name, tag_value) rows of one table's column tags."""
    return (tag_refs.where((F.col("tag_name") == tag_name) & (F.col("domain") == "COLUMN")
                           & (F.col("object_name") == table))
            .select("column_name", "tag_value").distinct())


def invalid_tags(tags: DataFrame, policy: Mapping[str, frozenset[str]] = DEFAULT_POLICY) -> DataFrame:
    """Column tags whose value is outside the policy's allowed list (always masked)."""
    allowed = list(policy)
    return tags.where(F.col("tag_value").isNull() | ~F.col("tag_value").isin(allowed))


def mask_columns(df: DataFrame, tags: DataFrame, roles: Iterable[str],
                 policy: Mapping[str, frozenset[str]] = DEFAULT_POLICY) -> DataFrame:
    """Mask the tagged columns of ``df`` that the active ``roles`` may not see."""
    active = set(roles)
    by_col: dict[str, list] = {}
    for row in tags.collect():
        by_col.setdefault(row["column_name"], []).append(row["tag_value"])
    for row in invalid_tags(tags, policy).collect():
        LOG.warning("column %s carries tag value %r outside the allowed list; it is masked",
                    row["column_name"], row["tag_value"])
    cols = []
    for c in df.columns:
        values = by_col.get(c)
        if values is None:
            cols.append(F.col(c))
            continue
        visible = all(v in policy and policy[v] & active for v in values)
        if visible:
            cols.append(F.col(c))
        else:
            # A masked column holds text, whatever its stored type.
            cols.append(F.lit(MASK).alias(c))
    return df.select(*cols)
