"""Convert rows to a declared schema the way the document models do.

Each column is converted with ``try_cast``: a fractional number becomes an
integer by truncation, while text that is not a number of the target type
becomes null instead of failing the job (Spark's ANSI mode makes a plain
``cast`` throw).  Columns are matched by name, case-insensitively; absent
columns become typed nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def coerce_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = {c.lower(): c for c in df.columns}
    out = []
    for f in schema.fields:
        src = cols.get(f.name.lower())
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            out.append(F.col(src).alias(f.name))
        else:
            out.append(F.col(src).try_cast(f.dataType).alias(f.name))
    return df.select(out)
