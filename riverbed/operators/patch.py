"""Partial updates of keyed rows held as text maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def patch_rows(base: DataFrame, patches: DataFrame, key: str, fields: str = "fields") -> DataFrame:
    """Apply one patch map per key to the base maps: members present in the patch
    overwrite (an explicit null included), all others keep their value; keys
    without a patch are unchanged and patches without a base row start from empty.
    Each side must hold at most one row per key."""
    b = base.select(key, F.col(fields).alias("_base"))
    p = patches.select(key, F.col(fields).alias("_patch"))
    empty = F.create_map().cast("map<string,string>")
    merged = F.map_concat(
        F.map_filter(F.coalesce("_base", empty), lambda k, _v: ~F.array_contains(F.map_keys(F.coalesce("_patch", empty)), k)),
        F.coalesce("_patch", empty))
    return b.join(p, key, "full_outer").select(key, merged.alias(fields))
