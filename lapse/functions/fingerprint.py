"""Order-independent table fingerprints.

A fingerprint depends only on the multiset of rows and on the column names
and types. Each row is serialised with the length before every value (nulls
marked explicitly), hashed with SHA-256, and two 60-bit slices of the digest are
summed as exact decimals. Sums do not depend on row order or partitioning,
a repeated row adds its hash twice, and any changed value changes the sum
except with negligible probability. The aggregate is partial and
distributive, so it costs one scan and one tiny merge at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_text(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        value = F.to_json(F.struct(c.alias("v"))) if f.dataType.typeName() in ("array", "map", "struct") else c.cast("string")
        parts.append(F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("null")))  # lengths tell where a value ends
    return F.concat(F.lit(""), *parts)


def fingerprint_columns(df: DataFrame) -> list[Column]:
    """Aggregate columns ``rows`` and ``fingerprint`` for ``df.agg``."""
    digest = F.sha2(_row_text(df), 256)
    low = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")
    high = F.conv(F.substring(digest, 16, 15), 16, 10).cast("decimal(38,0)")
    schema = df.schema.simpleString()
    rows = F.count(F.lit(1))
    text = F.concat_ws(
        ":",
        F.lit(schema),
        rows.cast("string"),
        F.coalesce(F.sum(low), F.lit(0)).cast("string"),
        F.coalesce(F.sum(high), F.lit(0)).cast("string"),
    )
    return [rows.alias("rows"), F.sha2(text, 256).alias("fingerprint")]


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``fingerprint`` of ``df``."""
    return df.agg(*fingerprint_columns(df))
