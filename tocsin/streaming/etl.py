"""Incrementally ingest CSV files into a store as they arrive."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.jobs import tables
from tocsin.jobs.etl import build_delivery_rows
from tocsin.sources import csv_files
from tocsin.sources.csv_files import CATEGORY_FILES, MESSAGE_FILES, CsvLayout
from tocsin.sources.scratch import materialize
from tocsin.sources.store import Store
from tocsin.streaming.sink import AVAILABLE_NOW, TriggerConfig, write_to_store


def load_arriving_files(
    messages_path: str,
    categories_path: str,
    store: Store,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the first record of each new id to the stored tables. Files must arrive in name order.

    Previously seen ids are tracked in the store's tables rather than in streaming state, so batch
    and streaming jobs can alternate on the same store.
    """
    paths = {MESSAGE_FILES: str(messages_path), CATEGORY_FILES: str(categories_path)}

    def build_changes(snapshot: Store, batch_df: DataFrame) -> dict:
        pending = materialize(_get_pending_files(snapshot, batch_df, paths))
        delivery = {}
        files = pending.select("dataset", "path").collect()
        for layout in paths:
            dataset_paths = [
                csv_files.literal_path(path)
                for dataset, path in files
                if dataset == layout.dataset
            ]
            delivery[layout] = materialize(
                csv_files.read_records(snapshot.spark, dataset_paths, layout)
            )
        return {
            "append": build_delivery_rows(delivery, known=snapshot)
            | {tables.STREAMED_FILES: pending}
        }

    file_stream = csv_files.stream_files(store.spark, paths, pace.files_per_batch)
    return write_to_store(file_stream, store, checkpoint, build_changes, pace)


def _get_pending_files(
    store: Store, batch_df: DataFrame, paths: dict[CsvLayout, str]
) -> DataFrame:
    """Return the files not yet loaded, up to the batch's last file by name in each dataset.

    Spark discovers files in modification-time order, so a file may appear before one with an
    earlier name. Both are then loaded together, and the earlier one is skipped in its own batch.
    """
    listings = [
        csv_files.delivered_files(store.spark, path, layout)
        for layout, path in paths.items()
    ]
    upper_bounds = batch_df.groupBy("dataset").agg(F.max("place").alias("last"))
    pending = (
        reduce(DataFrame.union, listings)
        .join(upper_bounds, "dataset")
        .where("place <= last")
    )
    if tables.STREAMED_FILES in store:
        pending = pending.join(
            store.table(tables.STREAMED_FILES), ["dataset", "path"], "left_anti"
        )
    return pending.select("dataset", "path")
