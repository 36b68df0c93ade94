"""Keep the daily history current from a stream of change-log files.

The change log arrives as Parquet files in sync order. Each micro-batch
refreshes the stored daily history from the latest stored day on, as
``plans.refresh`` does: from the changes of the batch and the last change of
each ticket and field that the batch before left. No batch reads an earlier
one's changes. Structured Streaming's checkpoint records which files each
batch consumed, so a restart resumes after the last committed batch, and a
batch that is processed again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import history
from deskpulse.plans.refresh import refresh_with_batch
from deskpulse.plans.tables import SourceTables
from deskpulse.settings import Settings
from deskpulse.sources.schemas import SOURCE_SCHEMAS


def run_field_history_stream(
    spark: SparkSession,
    changes_path: str,
    source: str | dict,
    table_path: str,
    checkpoint_path: str,
    settings: Settings | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Consume every change-log file available under ``changes_path``, one
    or more files per batch, and return the maintained history table."""
    settings = settings or Settings()
    stream = (
        spark.readStream.schema(SOURCE_SCHEMAS["ticket_field_history"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(changes_path)
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tickets = SourceTables(spark, source, settings).tickets
        refresh_with_batch(spark, table_path, batch, batch_id, tickets, settings)

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_path).select(*history.history_columns(settings.tracked_fields))
