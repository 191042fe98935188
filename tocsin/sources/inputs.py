"""Input table schemas and readers; each is a ``<name>.parquet`` file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_messages": "record_no bigint, id bigint, message string, source_text string, genre string",
    "raw_categories": "record_no bigint, id bigint, categories string",
    "label_corrections": (
        "correction_id bigint, id bigint, corrected_at timestamp_ntz, categories string"
    ),
    "classify_requests": (
        "request_id bigint, received_at timestamp_ntz, sent_at timestamp_ntz, genre string,"
        " query_text string"
    ),
    "model_reviews": (
        "review_id bigint, model_id bigint, sample_id bigint, reviewed_at timestamp_ntz,"
        " genre string, true_flags array<int>, predicted_flags array<int>, scores array<double>"
    ),
    "past_models": "model_id bigint, category_names array<string>",
    "stop_words": "word string, lang string",
    "lexicon": "word string, word_class string",
    "irregular_forms": "inflected string, base_word string, word_class string",
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def get_stream_path(data_dir: str, table_name: str) -> str:
    """Return a glob pattern for reading an input table as a stream.

    The file stream source rejects a plain path to a single file but accepts a glob that matches it.
    """
    return f"{data_dir}/{{{table_name}.parquet}}"


def read_input_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving at ``path`` using the schema declared for ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
