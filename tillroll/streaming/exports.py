"""Loading export files as they arrive.

Raw export rows are read as a stream of files; each micro-batch is validated
and appended exactly as the batch loader does it. Appends skip keys that are
already loaded, so a micro-batch replayed after a failure, or a file
delivered again, adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import EXTRACT_SCHEMA
from tillroll.sources.exports import append_export_rows
from tillroll.streaming.stores import run_available, stream_source


def load_exports_stream(spark: SparkSession, extract_path: str, out: str, max_files_per_trigger: int = 16) -> None:
    """Validate and load every newly arrived export file into ``out/lines`` and ``out/quarantine``."""
    raw = stream_source(spark, extract_path, EXTRACT_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_export_rows(batch, f"{out}/lines", f"{out}/quarantine")

    run_available(raw, f"{out}/checkpoint/exports", "append", sink)
