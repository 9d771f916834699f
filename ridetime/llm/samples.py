"""Training folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str) -> Column:
    """True for the fifth of the documents that no model learns from. A null
    id is never held out (nor learned from)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of doc_id, so
    that the choice is the same on every run. The labels are few: they are the
    classes of a model."""
    counts = rows.groupBy(label).count().collect()
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r["count"]))]) if counts else None
    if share is None:
        return rows
    draw = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < share[F.col(label)])
