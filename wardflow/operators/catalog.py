"""Classification tags of catalogue columns, inherited from wider objects.

A tag set on a database holds for its schemas, one on a schema for its tables
and one on a table for its columns, unless the narrower object sets the same
tag itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of the objects that hold a tag, from the widest to the narrowest.
SCOPES = ("object_database", "object_schema", "object_name", "column_name")
SCOPE_NAMES = ("DATABASE", "SCHEMA", "TABLE", "COLUMN")

#: Values that the classification tags may have.  Other tags may have any.
ALLOWED_VALUES = {
    "DATA_CLASSIFICATION": ("PUBLIC", "INTERNAL", "CONFIDENTIAL", "PHI"),
    "COMPLIANCE_CATEGORY": ("HIPAA", "PCI", "GENERAL", "AUDIT_REQUIRED"),
}


def _own_tags(tags: DataFrame, depth: int) -> DataFrame:
    """Tags set on objects of one scope, as a map per object.

    Should an object have one tag twice, the greater value counts.
    """
    on = [F.col(c).isNotNull() for c in SCOPES[:depth]] + [F.col(c).isNull() for c in SCOPES[depth:]]
    for condition in on:
        tags = tags.filter(condition)
    keys = SCOPES[:depth]
    return tags.groupBy(*keys, "tag_name").agg(F.max("tag_value").alias("tag_value")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(
            "tag_name", F.struct("tag_value", F.lit(SCOPE_NAMES[depth - 1]).alias("set_on"))))).alias("own"))


def _with_inherited(own: Column, inherited: Column) -> Column:
    """An object's own tags and those inherited ones that it doesn't set itself."""
    return F.when(own.isNull(), inherited).when(inherited.isNull(), own).otherwise(
        F.map_concat(F.map_filter(inherited, lambda name, _: ~F.map_contains_key(own, name)), own))


def tag_report(entries: DataFrame, allowed: Mapping[str, Sequence[str]] = ALLOWED_VALUES) -> DataFrame:
    """One row per existing column and tag: its value, where that was set, and whether the value is allowed.

    ``entries`` is the catalogue.  Tags are passed down one scope at a time, so each join
    meets an object only with the objects directly in it, however many
    columns a database has.  Tags of objects without columns don't show.
    """
    live = entries.filter(F.col("deleted").isNull())
    columns = live.filter(F.col("entry_kind") == "COLUMN").select(*SCOPES, "ordinal_position")
    tags = live.filter((F.col("entry_kind") == "TAG") & F.col("tag_name").isNotNull())
    passed = None
    for depth in range(1, len(SCOPES) + 1):
        keys = list(SCOPES[:depth])
        objects = columns if depth == len(SCOPES) else columns.select(*keys).distinct()
        objects = objects.join(_own_tags(tags, depth), keys, "left")
        if passed is None:
            passed = objects.withColumnRenamed("own", "tags")
        else:
            objects = objects.join(passed.withColumnRenamed("tags", "inherited"), keys[:-1], "left")
            passed = objects.withColumn("tags", _with_inherited(F.col("own"), F.col("inherited"))).drop("own", "inherited")
    rows = passed.select(*SCOPES, "ordinal_position", F.explode("tags").alias("tag_name", "tag"))
    is_allowed = F.lit(True)
    for name, values in allowed.items():
        is_allowed = F.when(F.col("tag_name") == name, F.coalesce(F.col("tag.tag_value").isin(*values), F.lit(False))).otherwise(is_allowed)
    return rows.select(*SCOPES, "ordinal_position", "tag_name", "tag.tag_value", "tag.set_on", is_allowed.alias("allowed"))
