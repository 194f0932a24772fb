"""Written tables in the shared folder.

Jobs that must leave a table behind write Parquet into a fresh folder under
the session's shared folder (``spark.checkpoint.dir``) and continue from the
written copy, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import job_dir


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new folder (``path``, or a fresh one in
    the shared folder) and read it back. An existing folder is an error."""
    target = path or job_dir(spark, name)
    df.write.mode("error").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
