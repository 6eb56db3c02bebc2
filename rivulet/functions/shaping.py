"""Column helpers for declared schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(col: Column | str, type_ddl: str, name: str) -> Column:
    """``col`` cast to ``type_ddl`` and declared non-nullable; a null value fails the job.

    Spark will not narrow a nullable column by cast; the null check raises instead of
    letting a null through, and the fallback literal (never reached) gives the column a
    non-nullable type.
    """
    c = F.col(col) if isinstance(col, str) else col
    checked = F.when(c.isNull(), F.raise_error(F.lit(f"null value in non-nullable column {name}")))
    return F.coalesce(checked.otherwise(c.cast(type_ddl)), F.lit(0).cast(type_ddl)).alias(name)
