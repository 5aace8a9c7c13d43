"""Incremental ingestion: landing files are judged and loaded as they arrive.

The landing folder is read with ``readStream``; every micro-batch of newly arrived files
becomes one ingestion run whose run id is derived from the batch id. Files are judged in
arrival order (arrival time, then name, both feeds interleaved) against the warehouse as left
by every earlier batch, with all the rules of a standard run. The streaming checkpoint gives
each file to exactly one batch, and the run for a batch id is resumable: a batch replayed after
a stop reuses its recorded outcomes and committed appends, so no file is judged or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import ingest as I
from tillroll.sources.tables import Warehouse
from tillroll.streaming.reports import consume


def batch_run_id(stream_name: str, batch_id: int) -> str:
    return f"{stream_name}-batch-{batch_id:09d}"


def stream_ingest(spark: SparkSession, landing_stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                  stream_name: str = "landing", options: I.IngestOptions = I.ARRIVAL) -> DataFrame:
    """Consume a stream of landing files into the warehouse; return every file's outcome so far."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        I.run_ingest(spark, batch, warehouse, options, run_id=batch_run_id(stream_name, batch_id))

    consume(landing_stream, handle, checkpoint)
    return stream_outcomes(spark, warehouse, stream_name)


def stream_outcomes(spark: SparkSession, warehouse: Warehouse, stream_name: str) -> DataFrame:
    """Outcomes recorded by all committed batch runs of a stream."""
    recorded = warehouse.recorded_outcomes(f"{stream_name}-batch-*")
    if not recorded:
        return spark.createDataFrame([], "file_name string, feed string, outcome string, rows_loaded bigint")
    return spark.read.parquet(*recorded).select(*I.OUTCOME_COLUMNS).where(F.col("file_name").isNotNull())
