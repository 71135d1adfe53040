"""Read the workload's Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its explicit schema.

    The schema is never inferred, so a column that changes type upstream fails
    at the scan instead of silently changing results downstream.
    """
    return spark.read.schema(TABLES[name]).parquet(os.path.join(tables_dir, f"{name}.parquet"))
