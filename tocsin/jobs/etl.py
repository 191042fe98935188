"""Load messages and their labels into a store from an export or from CSV deliveries."""

import logging
import operator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.jobs import tables
from tocsin.operators import cleaning
from tocsin.operators.audits import file_report
from tocsin.operators.joins import drop_existing_keys
from tocsin.operators.ranking import number_rows_within
from tocsin.session import run_concurrently
from tocsin.sources import csv_files
from tocsin.sources.csv_files import (
    CATEGORY_FILES,
    MESSAGE_FILES,
    CsvLayout,
    InvalidInput,
)
from tocsin.sources.scratch import freed_shuffles, materialize, scratch_scope
from tocsin.sources.store import Store

log = logging.getLogger(__name__)

# The CSV records of a delivery, keyed by file layout.
Delivery = dict[CsvLayout, DataFrame]

# Incrementally maintained tables that become stale when their source table is replaced.
_DERIVED_TABLES = {
    tables.MESSAGES: (tables.MESSAGE_LABELS, tables.VOCABULARY, tables.COUNTED_IDS),
    tables.CATEGORIES: (tables.APPLIED_CORRECTIONS, tables.OVERRULED_LABELS),
}
_COUNTED_TABLES = (tables.MESSAGE_IDS, tables.CATEGORY_IDS, tables.CATEGORIES)


class LoadTotals(NamedTuple):
    """Ingestion counts for a store. Message ids are counted before blank messages are dropped."""

    message_ids: int
    category_ids: int
    positive_labels: int


def load_files(
    messages_path: str,
    categories_path: str,
    store: Store,
    strict: bool = False,
    id_column: str | None = None,
) -> Store:
    """Overwrite the stored tables with a delivery of CSV files and record the load totals.

    Rejected records and malformed entries are quarantined; with ``strict`` they fail the job.
    Columns are mapped by position unless ``id_column`` is set. In that case they are mapped by each
    file's header, ``id_column`` is stored as ``id``, and all extra columns are stored as strings.
    """
    with scratch_scope(store.spark):
        delivery = read_delivery(
            store.spark, messages_path, categories_path, strict, id_column
        )
        return _replace(store, build_delivery_rows(delivery))


def merge_files(
    messages_path: str | None,
    categories_path: str | None,
    store: Store,
    strict: bool = False,
) -> Store:
    """Append the delivered records whose ids are new to the store, without rewriting existing rows.

    Messages and labels can arrive separately, so either path may be ``None``.
    """
    with scratch_scope(store.spark):
        delivery = read_delivery(store.spark, messages_path, categories_path, strict)
        new_rows = build_delivery_rows(delivery, known=store)
        return _log_totals(
            store.commit(append=new_rows, replace=_compute_totals(new_rows))
        )


def load_export(
    store: Store,
    raw_messages: DataFrame | None = None,
    raw_categories: DataFrame | None = None,
    strict: bool = False,
) -> Store:
    """Overwrite the stored messages, labels or both with an export ordered by ``record_no``."""
    with scratch_scope(store.spark), freed_shuffles(store.spark):
        replacements = {}
        if raw_messages is not None:
            replacements |= _build_message_rows(
                raw_messages.withColumnRenamed("record_no", "position")
            )
        if raw_categories is not None:
            source_columns = {
                "position": F.col("record_no"),
                "file_name": F.lit(None).cast("string"),
            }
            replacements |= _build_category_rows(
                raw_categories.withColumns(source_columns)
            )
            if strict:
                _raise_if_any(
                    replacements[tables.BROKEN_ENTRIES], "broken label entries"
                )
        return _replace(store, replacements)


def read_delivery(
    spark: SparkSession,
    messages_path: str | None,
    categories_path: str | None,
    strict: bool = False,
    id_column: str | None = None,
) -> Delivery:
    """Parse all files once, before anything is written to a store."""
    sources = _source_paths(messages_path, categories_path)
    if id_column is None:
        scans = _read_sources(spark, sources)
    else:
        read_by_header = partial(csv_files.by_header, spark, id_column=id_column)
        scans = dict(read_by_header(path, layout) for layout, path in sources.items())
        sources = dict(zip(scans, sources.values()))
    parsed = run_concurrently(
        spark, [partial(materialize, scan) for scan in scans.values()]
    )
    delivery = dict(zip(scans, parsed))
    if strict:
        _check_files(spark, sources, delivery, strict)
    return delivery


def scan_files(path: str, layout: CsvLayout, quarantine: Store) -> DataFrame:
    """Return the accepted records under ``path``, with a 1-based ``row_no`` per file.

    Duplicates are kept. Rejected records are appended to the ``quarantine`` store.
    """
    records = materialize(csv_files.read_records(quarantine.spark, str(path), layout))
    quarantine.commit(append=_build_rejected_rows({layout: records}, quarantine))
    accepted = csv_files.accepted_records(records)
    numbered = number_rows_within(
        accepted, ["file_name"], ["position"], "row_no", start=1
    )
    return numbered.select("file_name", "row_no", *layout.fields)


def validate_files(
    spark: SparkSession, messages_path: str, categories_path: str, strict: bool = False
) -> DataFrame:
    """Return a per-file validation report without loading; with ``strict``, invalid files raise."""
    sources = _source_paths(messages_path, categories_path)
    return _check_files(spark, sources, _read_sources(spark, sources), strict)


def load_totals(store: Store) -> LoadTotals:
    """Return the store's cumulative ingestion counts."""

    def count_rows(name: str) -> int:
        return store.table(name).count() if name in store else 0

    return LoadTotals(
        *run_concurrently(
            store.spark, [partial(count_rows, name) for name in _COUNTED_TABLES]
        )
    )


def build_delivery_rows(
    delivery: Delivery, known: Store | None = None
) -> dict[str, DataFrame]:
    """Build each table's rows from CSV records, skipping those already in the ``known`` store."""

    def build_layout_rows(layout: CsvLayout) -> dict[str, DataFrame]:
        accepted = csv_files.accepted_records(delivery[layout])
        if layout.dataset == MESSAGE_FILES.dataset:
            rows = _build_message_rows(accepted.drop("file_name"), known)
        else:
            rows = _build_category_rows(
                accepted.withColumn("record_no", F.lit(None).cast("long")), known
            )
        return rows | {
            layout.dataset: _with_extra_columns(rows[layout.dataset], layout)
        }

    spark = next(iter(delivery.values())).sparkSession
    layout_rows = run_concurrently(
        spark, [partial(build_layout_rows, layout) for layout in delivery]
    )
    return reduce(operator.or_, layout_rows, _build_rejected_rows(delivery, known))


def _with_extra_columns(rows: DataFrame, layout: CsvLayout) -> DataFrame:
    """Expand ``further`` into columns, suffixing empty or duplicate names (ignoring case) with ``_``."""
    columns = rows.drop("further").columns
    used_names = {"", *columns}
    for index, name in enumerate(layout.further):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(F.col("further")[index].alias(name))
    return rows.select(columns)


def _replace(store: Store, rows: dict[str, DataFrame]) -> Store:
    stale_tables = [name for source in rows for name in _DERIVED_TABLES.get(source, ())]
    stale_tables.append(tables.STREAMED_FILES)
    return _log_totals(
        store.commit(replace=rows | _compute_totals(rows), drop=stale_tables)
    )


def _compute_totals(rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the :class:`LoadTotals` table for the rows written by a single job."""
    tagged_dfs = [
        rows[name].select(F.lit(name).alias("table"))
        for name in _COUNTED_TABLES
        if name in rows
    ]
    counts = [F.count_if(F.col("table") == name) for name in _COUNTED_TABLES]
    totals = reduce(DataFrame.union, tagged_dfs).agg(*counts)
    return {tables.LOAD_TOTALS: totals.toDF(*LoadTotals._fields)}


def _build_rejected_rows(
    delivery: Delivery, known: Store | None
) -> dict[str, DataFrame]:
    rejected_dfs = [
        csv_files.rejected_records(records, layout)
        for layout, records in delivery.items()
    ]
    name = tables.REJECTED_RECORDS
    return {name: _filter_new_rows(reduce(DataFrame.union, rejected_dfs), known, name)}


def _build_message_rows(
    records: DataFrame, known: Store | None = None
) -> dict[str, DataFrame]:
    deduped = _deduplicate_new_records(records, known, tables.MESSAGE_IDS)
    return {
        tables.MESSAGE_IDS: deduped.select("id"),
        tables.MESSAGES: cleaning.drop_blank_messages(deduped),
    }


def _build_category_rows(
    records: DataFrame, known: Store | None = None
) -> dict[str, DataFrame]:
    deduped = _deduplicate_new_records(records, known, tables.CATEGORY_IDS)
    return {
        tables.CATEGORY_IDS: deduped.select("id"),
        tables.CATEGORIES: cleaning.positive_labels(
            deduped, *{"further"} & {*deduped.columns}
        ),
        tables.BROKEN_ENTRIES: cleaning.broken_entries(
            deduped, "file_name", "record_no", "id"
        ),
    }


def _deduplicate_new_records(
    records: DataFrame, known: Store | None, ids_table: str
) -> DataFrame:
    """Return the first record for each new id, materialized because several tables derive from it."""
    deduped = materialize(
        cleaning.get_first_records(records, "position").drop("position")
    )
    new_records = _filter_new_rows(deduped, known, ids_table)
    return deduped if new_records is deduped else materialize(new_records)


def _filter_new_rows(rows: DataFrame, known: Store | None, name: str) -> DataFrame:
    if known is None or name not in known:
        return rows
    existing = known.table(name)
    return drop_existing_keys(rows, existing, existing.columns)


def _source_paths(
    messages_path: str | None, categories_path: str | None
) -> dict[CsvLayout, str]:
    paths = {MESSAGE_FILES: messages_path, CATEGORY_FILES: categories_path}
    if not any(paths.values()):
        raise ValueError("a delivery needs a messages path or a categories path")
    return {layout: str(path) for layout, path in paths.items() if path}


def _read_sources(spark: SparkSession, sources: dict[CsvLayout, str]) -> Delivery:
    return {
        layout: csv_files.read_records(spark, path, layout)
        for layout, path in sources.items()
    }


def _check_files(
    spark: SparkSession, sources: dict[CsvLayout, str], delivery: Delivery, strict: bool
) -> DataFrame:
    reports = [
        file_report(delivery[layout], csv_files.file_names(spark, path)).select(
            F.lit(layout.dataset).alias("dataset"), "*"
        )
        for layout, path in sources.items()
    ]
    report = reduce(DataFrame.union, reports)
    if strict:
        report = materialize(report)
        _raise_if_any(
            report.where(~F.col("passed")), "files with bad records or label entries"
        )
    return report


def _raise_if_any(violations: DataFrame, description: str) -> None:
    examples = violations.take(3)
    if examples:
        raise InvalidInput(
            f"found {description}, such as {[row.asDict() for row in examples]}"
        )


def _log_totals(store: Store) -> Store:
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s took in %s",
            store.path,
            store.table(tables.LOAD_TOTALS).first().asDict(),
        )
    return store
