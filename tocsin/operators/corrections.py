"""Label corrections: the latest correction for a message replaces all of its labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.labels import positive_names
from tocsin.operators.dedup import last_per_key
from tocsin.operators.evaluation import label_counts


def _is_valid() -> Column:
    return F.col("id").isNotNull() & F.col("categories").isNotNull()


def _recency_key() -> Column:
    return F.struct("corrected_at", "correction_id")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each id by event time. Supports streaming input."""
    return last_per_key(corrections.where(_is_valid()), ["id"], _recency_key())


def ignored_corrections(corrections: DataFrame) -> DataFrame:
    """Return the distinct corrections whose ``id`` or ``categories`` is null."""
    return corrections.where(~_is_valid()).distinct()


def filter_newer_corrections(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the corrections in ``latest`` that are newer than any ``applied`` to the same id."""
    return (
        latest.join(
            applied.select("id", _recency_key().alias("_applied")), "id", "left"
        )
        .where(F.col("_applied").isNull() | (_recency_key() > F.col("_applied")))
        .select(*latest.columns)
    )


def count_label_changes(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count the corrected messages where each label was ``confirmed``, ``removed`` or ``added``.

    ``records`` holds the originally loaded label string for each id.
    """

    def parse_labels(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "id", F.array_distinct(positive_names(F.col("categories"))).alias(name)
        )

    corrected = parse_labels(latest_corrections(corrections), "truth")
    counts = label_counts(parse_labels(records, "predicted").join(corrected, "id"))
    return counts.toDF("category_name", "confirmed", "removed", "added")


def replace_rows(
    target: DataFrame, ids: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return ``target`` with all rows matching ``ids`` removed and ``replacements`` appended."""
    return target.join(ids.select("id"), "id", "left_anti").unionByName(replacements)
