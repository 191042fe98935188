"""Apply corrections to the stored labels."""

from pyspark.sql import DataFrame

from tocsin.jobs import tables
from tocsin.operators.cleaning import broken_entries, positive_labels
from tocsin.operators.corrections import (
    ignored_corrections,
    latest_corrections,
    filter_newer_corrections,
    replace_rows,
)
from tocsin.operators.joins import drop_existing_keys
from tocsin.sources.scratch import materialize, scratch_scope
from tocsin.sources.store import Store


def apply_corrections(store: Store, corrections: DataFrame) -> Store:
    """Replace each corrected id's labels with those of its latest correction, in a single commit.

    The store tracks the active correction for each id, even one that removed all its labels, so
    batches are idempotent and can be applied in any order. Only files containing a corrected id
    are rewritten. Extra columns in the labels table are null on the corrected rows.
    """
    with scratch_scope(store.spark):
        return _commit_corrections(store, corrections)


def _commit_corrections(store: Store, corrections: DataFrame) -> Store:
    def filter_new_rows(df: DataFrame, name: str, key: str) -> DataFrame:
        return drop_existing_keys(df, store.table(name), [key]) if name in store else df

    latest = latest_corrections(corrections)
    if tables.APPLIED_CORRECTIONS in store:
        latest = filter_newer_corrections(
            latest, store.table(tables.APPLIED_CORRECTIONS)
        )
    latest = materialize(latest)

    categories = store.table(tables.CATEGORIES)
    ids = latest.select("id")
    corrected = positive_labels(latest).unionByName(
        categories.limit(0), allowMissingColumns=True
    )
    newly_corrected_ids = filter_new_rows(ids, tables.APPLIED_CORRECTIONS, "id")
    malformed_entries = broken_entries(corrections.dropna(), "correction_id", "id")
    quarantine = {
        tables.IGNORED_CORRECTIONS: ignored_corrections(corrections),
        tables.BROKEN_CORRECTIONS: malformed_entries.distinct(),
    }
    return store.commit(
        patch={tables.CATEGORIES: (ids, corrected)},
        upsert={tables.APPLIED_CORRECTIONS: (latest.drop("categories"), ["id"])},
        append={
            tables.OVERRULED_LABELS: categories.join(
                newly_corrected_ids, "id", "left_semi"
            ),
            tables.CATEGORY_IDS: filter_new_rows(ids, tables.CATEGORY_IDS, "id"),
            **{
                name: filter_new_rows(df, name, "correction_id")
                for name, df in quarantine.items()
            },
        },
    )


def labels_with_origin(store: Store) -> DataFrame:
    """Return the stored labels with their source ``correction_id`` (null if uncorrected)."""
    applied = store.table(tables.APPLIED_CORRECTIONS).select("id", "correction_id")
    return store.table(tables.CATEGORIES).join(applied, "id", "left")


def uncorrected_labels(store: Store) -> DataFrame:
    """Return the stored labels as they would be with no corrections applied."""
    categories = store.table(tables.CATEGORIES)
    if tables.APPLIED_CORRECTIONS not in store:
        return categories
    applied = store.table(tables.APPLIED_CORRECTIONS)
    return replace_rows(categories, applied, store.table(tables.OVERRULED_LABELS))
