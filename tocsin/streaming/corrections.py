"""Stream the label corrections log into a table of the latest correction per id."""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.functions.labels import join_names, positive_names
from tocsin.operators.corrections import latest_corrections
from tocsin.sources.inputs import read_input_stream
from tocsin.sources.store import Store
from tocsin.streaming.sink import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_into,
    write_to_store,
)

LATEST_CORRECTIONS = "latest_corrections"


def follow_corrections(
    source: str, output: Store, checkpoint: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the labels of the latest correction per id, by event time rather than arrival time."""
    corrections = read_input_stream(
        output.spark, source, "label_corrections", pace.files_per_batch
    )
    label_names = join_names(positive_names(F.col("categories"))).alias("label_names")
    latest = latest_corrections(corrections).select(
        "id", "correction_id", "corrected_at", label_names
    )
    return write_to_store(
        latest, output, checkpoint, upsert_into(LATEST_CORRECTIONS, ["id"]), pace
    )
