"""Columns that describe found spans: arrays of ``kind, start, end, base`` in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order of the array."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per document: how many base spans of each kind it has, a checksum of them, and all its spans as text."""
    base = F.filter("spans", lambda s: s["base"])
    names = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(names) - F.size(F.array_remove(names, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
