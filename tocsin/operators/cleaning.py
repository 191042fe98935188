"""Clean raw message and label records for the ``messages`` and ``categories`` tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions import labels as packed
from tocsin.functions.text import is_blank
from tocsin.operators.dedup import first_per_key


def get_first_records(records: DataFrame, order_col: str = "record_no") -> DataFrame:
    """Return the earliest record per id, regardless of content; null ids form a single group."""
    return first_per_key(records, ["id"], order_col)


def drop_blank_messages(messages: DataFrame) -> DataFrame:
    """Drop empty or whitespace-only messages. Null messages are kept and nothing is trimmed."""
    return messages.where(~is_blank(F.col("message")))


def clean_messages(records: DataFrame, order_col: str = "record_no") -> DataFrame:
    """Build the ``messages`` table rows. An id whose first message is blank is dropped entirely."""
    return _deduplicate_and_drop_blank(records, F.col("message"), order_col)


def measured_messages(records: DataFrame, order_col: str = "record_no") -> DataFrame:
    """Like :func:`clean_messages`, but ``message`` holds the text length (null for null text)."""
    return _deduplicate_and_drop_blank(records, F.length("message"), order_col)


def _deduplicate_and_drop_blank(
    records: DataFrame, message_expr: Column, order_col: str
) -> DataFrame:
    """Keep the first record per id, then drop blank messages.

    Blanks are flagged before the shuffle, so the text is only shuffled for jobs that need it.
    """
    flagged_df = records.withColumns(
        {"message": message_expr, "_is_blank": is_blank(F.col("message"))}
    )
    return (
        get_first_records(flagged_df, order_col)
        .where(~F.col("_is_blank"))
        .drop(order_col, "_is_blank")
    )


def explode_label_entries(records: DataFrame) -> DataFrame:
    """Explode ``categories`` into ``entry`` rows numbered from 1; null yields one null entry."""
    entries = F.posexplode_outer(packed.split_entries(F.col("categories")))
    return (
        records.select("*", entries.alias("entry_no", "entry"))
        .withColumn("entry_no", F.zeroifnull("entry_no").cast("long") + 1)
        .drop("categories")
    )


def positive_labels(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``id`` and ``category_name`` for each positive entry, skipping malformed entries."""
    entry = F.col("entry")
    positive_df = explode_label_entries(records).where(packed.is_positive(entry))
    return positive_df.select(
        "id", packed.entry_name(entry).alias("category_name"), *extra_cols
    )


def normalize_categories(records: DataFrame, order_col: str = "record_no") -> DataFrame:
    """Build the ``categories`` table rows from the first record of each id."""
    return positive_labels(get_first_records(records, order_col))


def broken_entries(records: DataFrame, *source_cols: str) -> DataFrame:
    """Return the entries that a strict load rejects, preceded by the source identifier columns."""
    return records.select(
        *source_cols, F.inline(packed.broken_entries(F.col("categories")))
    )
