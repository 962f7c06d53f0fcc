"""Replacing part of a saved result table.

Result tables hold rows of several periods.  A run over some periods
replaces exactly those periods' rows and keeps every other row, repeats
included.  On disk the same effect comes from writing a table partitioned
by period with dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_periods(old: DataFrame | None, new: DataFrame, periods) -> DataFrame:
    """Old rows of other periods plus all new rows; only the new rows without an old table or periods."""
    if old is None or not periods:
        return new
    kept = old.where(~F.col("period").isin(*periods) | F.col("period").isNull())
    aligned = kept.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in new.schema.fields
                            if f.name in kept.columns])
    return aligned.unionByName(new, allowMissingColumns=True)
