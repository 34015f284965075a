"""Producer-side key hashing, so that topics sharing a key line up by partition.

The rule is Java's String.hashCode: h = sum of u[i] * 31^(len-1-i) over the
UTF-16 code units of the key, wrapped to 32 bits; partition = (h & 0x7fffffff) mod n.
It is computed on the JVM with built-in array functions, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash_unsigned(key: Column) -> Column:
    """String.hashCode as an unsigned 32-bit value in a bigint."""
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(key, "UTF-16BE")), F.lit("(.{4})"), 1),
        lambda u: F.conv(u, 16, 10).cast("bigint"))
    return F.aggregate(units, F.lit(0).cast("bigint"),
                       lambda acc, u: F.pmod(acc * 31 + u, F.lit(_TWO_32)))


def java_string_hash(key: Column) -> Column:
    """String.hashCode as a signed 32-bit int."""
    h = java_string_hash_unsigned(key)
    return F.when(h >= _TWO_31, h - _TWO_32).otherwise(h).cast("int")


def key_partition(key: Column, num_partitions: int = 4) -> Column:
    """Partition of a text key; a null key goes to partition 0."""
    h = java_string_hash_unsigned(key)
    return F.coalesce(F.pmod(h, F.lit(_TWO_31)) % num_partitions, F.lit(0)).cast("int")
