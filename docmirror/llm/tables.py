"""Reading the text tables and staging intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.session import prepare_session, staged
from docmirror.sources.tables import table_path

__all__ = ["staged", "text_table"]


def text_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``<base>/<name>.parquet`` as stored; Spark plans the splits."""
    prepare_session(spark)
    return spark.read.parquet(table_path(base, name))
