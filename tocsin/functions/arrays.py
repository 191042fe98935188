"""Array expressions with no built-in Spark equivalent."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Convert a nested Python value of any size to a single constant-folded literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas don't recompute it per element."""
    return F.get(F.transform(F.array(value), body), 0)


def positions_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based positions of the items that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index + 1))
    )


def tally(items: Column) -> Column:
    """Count each distinct item, returning (``item``, ``occurrences``) structs sorted by item."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_starts = F.array_compact(
            F.transform(
                sorted_items,
                lambda item, index: F.when(
                    ~item.eqNullSafe(F.get(sorted_items, index - 1)), index
                ),
            )
        )
        return let(
            run_starts,
            lambda starts: F.transform(
                starts, lambda start, i: encode_run(sorted_items, starts, start, i)
            ),
        )

    def encode_run(
        sorted_items: Column, starts: Column, start: Column, index: Column
    ) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(sorted_items))
        return F.struct(
            F.get(sorted_items, start).alias("item"),
            (end - start).cast("long").alias("occurrences"),
        )

    return let(F.sort_array(items), run_length_encode)


def after(items: Column, index: Column) -> Column:
    """Return the items after the 0-based ``index``."""
    return F.slice(items, index + 2, F.size(items))
