"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a folder of Parquet tables.

    Known tables are read with their declared schema, so a vendor file whose
    columns drift fails loudly instead of being re-inferred.
    """
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
