"""Helpers for running streaming jobs and writing micro-batch output idempotently.

The feeds are delivered daily, so a job processes all available data and exits; the next run
resumes from its checkpoint. Spark may replay the last batch after a restart. Each batch therefore
writes to its own partition and reads only the output of earlier batches, so a replay writes the
same rows to the same location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from countywatch.operators.reshape import conform_to_schema
from countywatch.runtime import overwrite_table
from countywatch.sources.tables import read_or_empty

BATCH_COLUMN = "batch"


class BatchTable:
    """A Parquet table with one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition with ``df`` and return the rows read back from it."""
        conformed_df = conform_to_schema(df, self.schema, required=self.schema.names)
        return overwrite_table(conformed_df, f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        return read_or_empty(self.spark, self.path, schema).drop(BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return read_or_empty(
            self.spark, f"{self.path}/{BATCH_COLUMN}={batch_id}", self.schema
        )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data available since the last checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each available micro-batch and its id, then stop the query."""
    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_dir,
    )
