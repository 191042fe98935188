"""Live genre and category counts from separate streams of messages and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.functions.labels import positive_names
from tocsin.functions.text import is_blank
from tocsin.sources.inputs import read_input_stream
from tocsin.sources.store import Store
from tocsin.streaming.sink import (
    AVAILABLE_NOW,
    TriggerConfig,
    increment_counts,
    write_to_store,
)

LIVE_COUNTS = "live_counts"
_KEY = ["chart", "name"]


def live_counts(
    messages_source: str,
    categories_source: str,
    output: Store,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain running message counts per genre and per category.

    Each source must arrive in ``record_no`` order. A single aggregation by id both selects the
    first record from each stream and joins them, regardless of the delay between them. Unlike a
    stream-stream join it partially aggregates skewed ids before the shuffle, and its state holds
    no message text.
    """

    def read_side(source: str, table: str, side: str, *fields: Column) -> DataFrame:
        records = read_input_stream(output.spark, source, table, pace.files_per_batch)
        # In a stream, current_timestamp() is the micro-batch timestamp, which is stable on replay.
        record = F.struct(
            F.current_timestamp().alias("batch_time"), "record_no", *fields
        )
        return records.select("id", record.alias(side))

    text = F.col("message")
    messages = read_side(
        messages_source,
        "raw_messages",
        "message",
        F.col("genre"),
        is_blank(text).alias("is_blank"),
        text.isNotNull().alias("has_text"),
    )
    label_names = positive_names(F.col("categories")).alias("names")
    labels = read_side(categories_source, "raw_categories", "labels", label_names)
    first_records = (
        messages.unionByName(labels, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.min("message").alias("message"), F.min("labels").alias("labels"))
    )

    def build_changes(store: Store, batch_df: DataFrame) -> dict:
        increments = batch_df.groupBy(*_KEY).agg(F.sum("added").alias("message_count"))
        return increment_counts(store, LIVE_COUNTS, _KEY, increments)

    return write_to_store(
        _compute_increments(first_records), output, checkpoint, build_changes, pace
    )


def _compute_increments(first_records: DataFrame) -> DataFrame:
    """Return the genre and category count increments for the current micro-batch.

    A genre is counted when its message arrives; labels are counted when first joined to a message.
    """

    def is_in_current_batch(side: str) -> Column:
        return F.col(f"{side}.batch_time") == F.current_timestamp()

    def build_increment(chart: str, name: Column, delta: Column) -> Column:
        return F.struct(
            F.lit(chart).alias("chart"), name.alias("name"), delta.alias("added")
        )

    genre = F.col("message.genre")
    genre_increments = F.array(
        build_increment("genre", genre, F.col("message.has_text").cast("int"))
    )
    label_increments = F.transform(
        "labels.names", lambda name: build_increment("category", name, F.lit(1))
    )
    increments = F.array(
        F.when(is_in_current_batch("message") & genre.isNotNull(), genre_increments),
        F.when(
            (is_in_current_batch("message") | is_in_current_batch("labels"))
            & F.col("id").isNotNull(),
            label_increments,
        ),
    )
    non_blank_records = first_records.where(~F.col("message.is_blank"))
    return non_blank_records.select(F.inline(F.flatten(F.array_compact(increments))))
