"""Publish stored tables to the catalog so that external tools can query them by name."""

from collections.abc import Sequence

from tocsin.jobs import tables
from tocsin.sources.store import Store

PUBLISHED_TABLES = (tables.MESSAGES, tables.CATEGORIES, tables.DICTIONARY)


def publish(
    store: Store,
    namespace: str,
    table_names: Sequence[str] | None = None,
    location: str | None = None,
) -> None:
    """Copy tables from one store version into the session catalog, overwriting any earlier copy.

    By default, publishes the messages, their labels and the label dictionary if it exists.
    A missing ``namespace`` is created at ``location``, or in the session warehouse by default.
    """
    if table_names is None:
        table_names = [
            name
            for name in PUBLISHED_TABLES
            if name in store or name != tables.DICTIONARY
        ]
    source_tables = {name: store.table(name) for name in table_names}
    create_sql = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)"
    if location:
        create_sql += " LOCATION '{}'".format(
            location.replace("\\", "\\\\").replace("'", "\\'")
        )
    store.spark.sql(create_sql, {"name": namespace})
    for name, df in source_tables.items():
        df.write.saveAsTable(f"{namespace}.{name}", format="parquet", mode="overwrite")
