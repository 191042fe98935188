"""Skew-resistant joins against lookup tables."""

import operator
import zlib
from collections.abc import Callable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tocsin.functions.arrays import nested_literal
from tocsin.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20

# Outside the HOT_KEYS most frequent keys, no key can account for over 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000

# A table within both limits is inlined into the query plan as a literal.
INLINE_ROWS = 20_000
INLINE_ROW_BYTES = 1_024

# Maximum number of ranges in a data-skipping filter.
VALUE_RANGES = 16


def _row_bytes() -> Column:
    return F.octet_length(F.to_json(F.struct("*")))


def _arrow_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Arrow, which has binary numbers and no per-row field names."""
    if isinstance(kind, StructType):
        return sum(_arrow_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, IntegralType | DoubleType):
        return F.lit(8)
    return 4 + F.octet_length(F.coalesce(value.cast("string"), F.lit("")))


def fits_broadcast(df: DataFrame, as_arrow: bool = False) -> bool:
    """Scan ``df`` and return whether it is small enough to broadcast, as rows or as Arrow."""
    row_size = _arrow_bytes(F.struct("*"), df.schema) if as_arrow else _row_bytes()
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup`` with few rows per key.

    A small lookup table is broadcast; otherwise the hot keys are salted. ``lookup`` is read twice,
    so it should be materialized or cheap to compute. ``how`` is ``inner`` or any left join.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count."""
    key_hash = F.xxhash64(*[_cast_join_key(name, rows, lookup) for name in key]).alias(
        "_key"
    )
    counts = materialize(
        rows.groupBy(key_hash).count().orderBy(F.desc("count")).limit(HOT_KEYS)
    )
    rows_per_salt = (counts.agg(F.sum("count")).first()[0] or 0) // HOT_KEYS + 1
    hot_keys = F.broadcast(
        counts.select("_key", F.ceil(F.col("count") / rows_per_salt).alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(hot_keys, "_key", "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_salts", F.lit(1))
    # Spark cannot hash maps, so cast them to strings.
    hash_cols = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in rows.dtypes
    ]
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*hash_cols), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def _cast_join_key(name: str, rows: DataFrame, lookup: DataFrame) -> Column:
    """Cast a join key to the common type of both sides, as a number's hash depends on its type."""
    if rows.select(name).dtypes == lookup.select(name).dtypes:
        return F.col(name)
    return F.col(name).cast(
        rows.select(name).union(lookup.select(name)).schema[0].dataType
    )


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a scan filter matching null and a few tight ranges around an integer column's values.

    Values within about 10% of each other share a log-scale bucket, so fewer than 1,000 buckets are
    collected regardless of the row count. The filter excludes the widest gaps between buckets.
    """
    value = F.col(column)
    bucket = F.floor(10 * F.signum(value) * F.log1p(F.abs(value.cast("double"))))
    buckets = (
        rows.where(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    edges = sorted(edge for _, *bounds in buckets for edge in bounds)
    gaps = nlargest(
        VALUE_RANGES - 1, batched(edges[1:-1], 2), key=lambda gap: gap[1] - gap[0]
    )
    ranges = batched(sorted([*edges[:1], *chain(*gaps), *edges[-1:]]), 2)
    return reduce(
        operator.or_, [value.between(*bounds) for bounds in ranges], value.isNull()
    )


def drop_existing_keys(
    rows: DataFrame, known: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``known``, which is usually a much larger table.

    ``known`` is first semi-joined to the keys of ``rows``. When there are few, Spark broadcasts
    them and only scans the large table, whereas a direct anti-join would shuffle it. If integer
    keys increase over time, Parquet statistics also let that scan skip older data.
    """
    if isinstance(known.schema[key[0]].dataType, IntegralType):
        known = known.where(build_range_filter(rows, key[0]))
    incoming_keys = rows.select(F.struct(*key).alias("_key")).distinct()
    matches = known.select(F.struct(*key).alias("_key")).join(
        incoming_keys, "_key", "left_semi"
    )
    return rows.join(matches, F.struct(*key) == F.col("_key"), "left_anti")


class ArrayLookup:
    """Maps the elements of an array column using a lookup table of ``key`` and ``value``.

    Keys must be unique strings. A small table is collected once and inlined as a literal hash
    table, making the rewrite a plain projection. A table that is still small enough to broadcast
    is probed in Arrow batches, and only a larger one is joined to the exploded elements. The
    lookup owns no scratch table, so it remains valid for as long as ``table`` does.
    """

    def __init__(self, table: DataFrame):
        entry = F.when(_row_bytes() <= INLINE_ROW_BYTES, F.struct("key", "value"))
        entries = [
            row[0] for row in table.select(entry).limit(INLINE_ROWS + 1).collect()
        ]
        self.is_inline = len(entries) <= INLINE_ROWS and None not in entries
        self.is_broadcast = not self.is_inline and fits_broadcast(table, as_arrow=True)
        self._table = table
        if self.is_broadcast:
            sc = table.sparkSession.sparkContext
            self._shared = sc.broadcast(table.toArrow().combine_chunks())
        if not self.is_inline:
            return
        # Spark scans map literals linearly, so hash the entries into an array of small maps.
        buckets = [{} for _ in range(len(entries) // 4 + 1)]
        for row in entries:
            bucket = buckets[zlib.crc32(row.key.encode()) % len(buckets)]
            bucket[row.key] = row.asDict(recursive=True)["value"]
        bucket_type = MapType(StringType(), table.schema["value"].dataType)
        self._buckets = nested_literal(buckets, ArrayType(bucket_type))
        self._bucket_count = len(buckets)

    def rewrite(
        self, rows: DataFrame, column: str, replace: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Map each element to ``replace(element, value)``, preserving order and dropping nulls.

        ``value`` is null for elements missing from the lookup table.
        """
        if self.is_inline:
            replaced = F.transform(
                column, lambda item: replace(item, self._value_of(item))
            )
        elif self.is_broadcast:
            dtype = ArrayType(self._table.schema["value"].dataType)
            replaced = F.zip_with(
                column, self.search(column, lambda x: x, dtype), replace
            )
        else:
            return self._rewrite_by_join(
                rows, column, replace(F.col("key"), F.col("value"))
            )
        return rows.withColumn(column, F.array_compact(replaced))

    def search(
        self,
        keys: Column | str,
        postprocess: Callable[[pa.ListArray], pa.Array],
        kind: DataType | str,
    ) -> Column:
        """Look up each array of ``keys`` in the broadcast table and ``postprocess`` the values."""
        broadcast_table = self._shared

        @F.arrow_udf(kind)
        def search(key_arrays: pa.Array) -> pa.Array:
            # Hashing the few keys of a batch is far cheaper than hashing the table for each batch.
            items = key_arrays.flatten()
            entries = broadcast_table.value.filter(
                pc.is_in(broadcast_table.value["key"], items)
            )
            values = (
                entries["value"]
                .take(pc.index_in(items, entries["key"]))
                .combine_chunks()
            )
            offsets = pc.subtract(key_arrays.offsets, key_arrays.offsets[0])
            return postprocess(pa.ListArray.from_arrays(offsets, values))

        return search(keys)

    def _rewrite_by_join(self, rows: DataFrame, column: str, item: Column) -> DataFrame:
        """Explode, join and regroup. Rows are materialized first to keep generated ids stable."""
        numbered = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
        arrays = numbered.select("_row", column).repartition("_row")
        elements = arrays.select(
            "_row", F.posexplode_outer(column).alias("place", "key")
        )
        non_null_items = F.collect_list(
            F.when(item.isNotNull(), F.struct("place", item.alias("item")))
        )
        rewritten = (
            lookup_join(elements, self._table, ["key"], "left")
            .groupBy("_row")
            .agg(F.sort_array(non_null_items)["item"].alias(column))
        )
        return numbered.drop(column).join(rewritten, "_row").select(*rows.columns)

    def _value_of(self, item: Column) -> Column:
        bucket = F.get(self._buckets, (F.crc32(item) % self._bucket_count).cast("int"))
        return F.try_element_at(bucket, item)
