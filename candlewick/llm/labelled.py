"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows (key, label) of each class, the same ones on every run.

    Keeps the rows whose hash falls under the class's share, so nothing is
    sorted or gathered. Classes with fewer rows are kept whole. The number of
    classes is that of a label set, not of the data.
    """
    rows = rows.select(key, label).where(F.col(label).isNotNull() & F.col(key).isNotNull())
    sizes = rows.groupBy(label).count().collect()
    share = F.lit(None).cast("double")
    for name, n in sizes:
        share = F.when(F.col(label) == F.lit(name), F.lit(min(1.0, per_class / n))).otherwise(share)
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.where(place < share)
