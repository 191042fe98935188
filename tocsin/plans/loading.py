"""Plans for each step of cleaning and storing the main export, and for auditing dropped records."""

from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions import labels as packed
from tocsin.jobs import tables
from tocsin.jobs.corrections import apply_corrections, labels_with_origin
from tocsin.jobs.etl import load_export
from tocsin.jobs.publishing import PUBLISHED_TABLES, publish
from tocsin.operators import audits, cleaning
from tocsin.operators.corrections import count_label_changes
from tocsin.operators.labels import distinct_labels, label_dictionary
from tocsin.operators.ranking import number_rows
from tocsin.plans.data_folder import DataFolder, scratch_store
from tocsin.sources.inputs import read_input
from tocsin.sources.scratch import new_scratch_path
from tocsin.sources.store import Store

MESSAGES_WITH_LABELS = """
SELECT id, message, category_name
FROM messages JOIN categories USING (id)
"""


def _read_label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.get_first_records(read_input(spark, data_dir, "raw_categories"))


def _load_label_store(spark: SparkSession, data_dir: str) -> Store:
    records = read_input(spark, data_dir, "raw_categories")
    return load_export(scratch_store(spark), raw_categories=records)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by id, keeping the earliest record even if it is blank."""
    return cleaning.get_first_records(read_input(spark, data_dir, "raw_messages"))


def drop_blank_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out blank message records without deduplicating ids."""
    return cleaning.drop_blank_messages(read_input(spark, data_dir, "raw_messages"))


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first record per id unless its text is blank; return the ``messages`` table."""
    records = read_input(spark, data_dir, "raw_messages")
    return load_export(scratch_store(spark), raw_messages=records).table(
        tables.MESSAGES
    )


def split_packed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and malformed entries in each deduplicated label record."""
    packed_labels = F.col("categories")
    return _read_label_records(spark, data_dir).select(
        "record_no",
        "id",
        F.array_size(packed.split_entries(packed_labels)).cast("long").alias("entries"),
        packed.count_broken_entries(packed_labels).cast("long").alias("broken_entries"),
    )


def explode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the deduplicated label records into one row per entry, with its position."""
    return cleaning.explode_label_entries(_read_label_records(spark, data_dir))


def parse_label_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed entry into its category name and flag text."""
    entry = F.col("entry")
    fields = {
        "category_name": packed.entry_name(entry),
        "flag_text": packed.entry_flag_text(entry),
    }
    well_formed = explode_labels(spark, data_dir).where(packed.is_well_formed(entry))
    return well_formed.withColumns(fields).drop("entry")


def cast_label_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each entry's flag to a number, or report why it could not be parsed."""
    entry = F.col("entry")
    return explode_labels(spark, data_dir).withColumns(
        {"flag": packed.entry_flag(entry), "problem": packed.entry_error(entry)}
    )


def keep_positive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive label entries with their source record and position."""
    positive_entries = explode_labels(spark, data_dir).where(
        packed.is_positive(F.col("entry"))
    )
    category_name = packed.entry_name(F.col("entry")).alias("category_name")
    return positive_entries.select("record_no", "id", "entry_no", category_name)


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per positive label of each id's first record; return table ``categories``."""
    return _load_label_store(spark, data_dir).table(tables.CATEGORIES)


def quarantine_label_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels and return the quarantined entries, which would fail a strict load."""
    quarantined = _load_label_store(spark, data_dir).table(tables.BROKEN_ENTRIES)
    return quarantined.select("record_no", "entry_no", "id", "entry", "reason")


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw message records, overwrite the table with its cleaned rows and read it back."""
    records = read_input(spark, data_dir, "raw_messages")
    store = scratch_store(spark).commit(replace={tables.MESSAGES: records})
    cleaned = cleaning.clean_messages(store.table(tables.MESSAGES))
    return store.commit(replace={tables.MESSAGES: cleaned}).table(tables.MESSAGES)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen the store after loading and scan the ``messages`` table for id, text and genre."""
    records = read_input(spark, data_dir, "raw_messages")
    path = load_export(scratch_store(spark), raw_messages=records).path
    return Store(spark, path).table(tables.MESSAGES).select("id", "message", "genre")


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored tables with a SQL query and number the rows by id and label."""
    joined = DataFolder(spark, data_dir).stored().sql(MESSAGES_WITH_LABELS)
    numbered = number_rows(joined, ["id", "category_name"], "row_no", start=1)
    return numbered.select("row_no", *joined.columns)


def etl_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each ETL stage."""
    return audits.row_counts(*DataFolder(spark, data_dir).export())


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped duplicates per input and id, and how many conflict with the retained record."""
    messages, categories = (
        audits.repeated_ids(records).select(F.lit(name).alias("dataset"), "*")
        for name, records in zip(
            ("messages", "categories"), DataFolder(spark, data_dir).export()
        )
    )
    return messages.union(categories)


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids excluded from the training data, with the reason for each."""
    return audits.lost_ids(*DataFolder(spark, data_dir).export())


def upsert_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the correction log and return each stored label with its source correction, if any."""
    corrections = read_input(spark, data_dir, "label_corrections")
    return labels_with_origin(
        apply_corrections(_load_label_store(spark, data_dir), corrections)
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections that confirm, remove or add each label, to reveal annotation errors."""
    corrections = read_input(spark, data_dir, "label_corrections")
    return count_label_changes(_read_label_records(spark, data_dir), corrections)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables, apply label corrections, republish and read from the catalog."""
    data = DataFolder(spark, data_dir)
    namespace = f"tocsin_{uuid4().hex}"
    store = data.stored()
    label_names = distinct_labels(
        store.table(tables.MESSAGES), store.table(tables.CATEGORIES)
    )
    store = store.commit(replace={tables.DICTIONARY: label_dictionary(label_names)})
    publish(store, namespace, location=new_scratch_path(spark, "namespace"))
    publish(apply_corrections(store, data.read("label_corrections")), namespace)
    published = [
        spark.table(f"{namespace}.{name}").select(F.lit(name).alias("table_name"), "*")
        for name in PUBLISHED_TABLES
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), published
    )
    return combined.drop("display_name")
