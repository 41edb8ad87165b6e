"""Which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of the documents that is kept for measuring a model."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0
