"""Reading input tables, and joins whose small side is broadcast only if small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.session import prepare_session

#: Rows of a narrow key table (some tens of bytes each) that may be broadcast.
BROADCAST_ROWS = 2_000_000


#: Text handed to a Python worker at a time; whole rows, so a long text may exceed it.
BATCH_BYTES = "2m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open ``<data_dir>/<name>.parquet`` in a session the operators can use.

    Sets the session's Arrow batch size, which bounds the memory of workers.
    """
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if ``df`` has at most ``limit`` rows, else leave it.

    ``df`` should be a table scan or a saved table, since its rows are counted.
    """
    return F.broadcast(df) if df.count() <= limit else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a variation of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
