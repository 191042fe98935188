"""Tests for the join and ranking operators that distribute skewed and large inputs across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows, physical_plan
from tocsin.operators import joins, ranking
from tocsin.operators.dedup import first_per_key, last_per_key
from tocsin.plans import features, features_sql, reviews, reviews_sql, text, text_sql
from tocsin.session import create_local_df
from tocsin.sources.scratch import materialize, scratch_scope

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "INLINE_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    return spark.range(8_000).select(key.alias("key"), "id")


def test_deduplication_preserves_nulls_in_selected_row(spark):
    rows = [
        (1, 2, "late", None),
        (1, 1, None, "early"),
        (None, 4, "b", "b"),
        (None, 3, "a", "a"),
    ]
    df = spark.createDataFrame(rows, "id int, n int, x string, y string")
    assert_rows(first_per_key(df, ["id"], "n"), [rows[1], rows[3]])
    assert_rows(last_per_key(df, ["id"], "n"), [rows[0], rows[2]])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, nothing_is_small):
    lookup_df = spark.range(30).select(
        (F.col("id") % 25).alias("key"), F.col("id").alias("value")
    )
    assert_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salting_spreads_hot_key_across_partitions(spark, skewed, nothing_is_small):
    joined_df = joins.lookup_join(skewed, spark.range(50).toDF("key"), ["key"], "left")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_salted_join_matches_int_and_bigint_keys(spark, skewed, nothing_is_small):
    lookup_df = spark.range(50).select(F.col("id").cast("int").alias("key"))
    assert (
        joins.lookup_join(skewed, lookup_df, ["key"]).count() == skewed.dropna().count()
    )


def test_small_lookup_table_is_broadcast(spark, skewed):
    plan = physical_plan(
        joins.lookup_join(skewed, spark.range(50).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_drop_existing_keys_is_null_safe(spark):
    incoming_df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (3, "c")], "id int, x string"
    )
    existing_df = spark.createDataFrame([(None,), (1,), (1,), (9,)], "id int")
    assert_rows(joins.drop_existing_keys(incoming_df, existing_df, ["id"]), [(3, "c")])
    assert_rows(
        joins.drop_existing_keys(incoming_df, existing_df.dropna(), ["id"]),
        [(None, "b"), (3, "c")],
    )


def test_drop_existing_keys_pushes_down_id_range_filter(spark):
    existing_df = materialize(spark.range(10_000))
    incoming_df = create_local_df(spark, [(100,), (9_999,), (10_005,)], "id bigint")
    new_df = joins.drop_existing_keys(incoming_df, existing_df, ["id"])
    assert_rows(new_df, [(10_005,)])
    assert "GreaterThanOrEqual(id,100)" in physical_plan(new_df)
    assert_rows(
        existing_df.where(joins.build_range_filter(incoming_df, "id")),
        [(100,), (9_999,)],
    )


def test_range_filter_covers_extreme_ids_with_few_ranges(spark, monkeypatch):
    monkeypatch.setattr(joins, "VALUE_RANGES", 3)
    ids = [None, 0, -(2**63), 2**63 - 1, *[(-3) ** power for power in range(39)]]
    df = create_local_df(spark, zip(ids), "id bigint")
    assert_rows(df.where(joins.build_range_filter(df, "id")), zip(ids))
    assert_rows(joins.drop_existing_keys(df.limit(0), df, ["id"]), [])


@pytest.mark.parametrize(("long_key", "is_inline"), [("k", True), ("k" * 5_000, False)])
@pytest.mark.parametrize("limit", [1 << 20, -1])
def test_array_lookup_preserves_order_and_duplicates(
    spark, monkeypatch, limit, long_key, is_inline
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    entries = [("a", "x"), ('é"\\\n', "y"), ("", "z"), ("🙏", "drop"), (long_key, "w")]
    lookup = joins.ArrayLookup(
        spark.createDataFrame(entries, "key string, value string")
    )
    assert lookup.is_inline == is_inline
    rows = [
        (1, ["b", "a", "🙏", 'é"\\\n', "a", "", long_key]),
        (2, []),
        *[(None, ["🙏"])] * 2,
    ]
    rewritten_df = lookup.rewrite(
        spark.createDataFrame(rows, "id int, items array<string>"),
        "items",
        lambda item, value: F.when(~value.eqNullSafe("drop"), F.coalesce(value, item)),
    )
    assert_rows(
        rewritten_df,
        [(1, ["b", "x", "y", "x", "z", "w"]), (2, []), (None, []), (None, [])],
    )


def test_large_array_lookup_is_usable_after_scratch_scope_exits(
    spark, nothing_is_small
):
    with scratch_scope(spark):
        lookup = joins.ArrayLookup(
            create_local_df(spark, [("a", "x")], "key string, value string")
        )
    df = create_local_df(spark, [(["b", "a"],)], "items array<string>")
    assert_rows(lookup.rewrite(df, "items", lambda _, value: value), [(["x"],)])


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (features.vectorize_requests, features_sql.VECTORIZE_REQUESTS),
        (text.unknown_term_rate, text_sql.UNKNOWN_TERM_RATE),
        (reviews.tune_thresholds, reviews_sql.TUNE_THRESHOLDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plans_match_sql_with_broadcast_disabled(
    spark, awkward_rows, plan, statement, nothing_is_small
):
    assert_matches_sql(plan(spark, awkward_rows), awkward_rows, statement)


def test_rows_are_numbered_across_partitions_in_code_point_order(spark):
    words = [f"{n * 7919 % 500}" for n in range(500)] + [
        "",
        "Z",
        "é",
        "￮",
        "\U0001f525",
    ]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    numbered_df = ranking.number_rows(df, ["word"], "n", start=1)
    assert_rows(
        numbered_df, [(word, n) for n, word in enumerate(sorted(words), start=1)]
    )
    assert len(numbered_df.inputFiles()) == 8
    assert_rows(ranking.number_rows(df.limit(0), ["word"], "n"), [])


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    return {
        name: rng.sample(range(10_000), size)
        for name, size in [("hot", 1_500), ("cold", 3)]
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "name string, value long")


def test_running_totals_accumulate_across_partitions(groups, grouped):
    totals_df = ranking.running_totals(
        grouped, ["name"], [F.desc("value")], {"sum": F.col("value")}
    )
    descending = {name: sorted(values, reverse=True) for name, values in groups.items()}
    assert_rows(
        totals_df,
        [
            (name, *pair)
            for name, v in descending.items()
            for pair in zip(v, accumulate(v))
        ],
    )


@pytest.mark.parametrize("limit", [5, 1_200])
def test_top_rows_per_group(groups, grouped, limit):
    top_df = ranking.top_per_group(grouped, ["name"], ["value"], limit, "n")
    expected = {name: sorted(values)[:limit] for name, values in groups.items()}
    assert_rows(
        top_df,
        [
            (name, v, n)
            for name in expected
            for n, v in enumerate(expected[name], start=1)
        ],
    )
    assert "Window " not in physical_plan(top_df) or ", Partial" in physical_plan(
        top_df
    )


def test_array_lookup_avoids_shuffle_when_arrow_size_fits_broadcast_limit(
    spark, monkeypatch
):
    lookup_df = spark.range(1_000).selectExpr(
        "string(id) AS key",
        "named_struct('term_index', int(id), 'idf', id / 7) AS value",
    )
    monkeypatch.setattr(joins, "INLINE_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", lookup_df.toArrow().nbytes - 1)
    assert not joins.ArrayLookup(lookup_df).is_broadcast
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 25_000)
    df = create_local_df(
        spark, [(["14", "x", "7", "14"],), (["x"],), ([],)], "items array<string>"
    )
    rewritten_df = joins.ArrayLookup(lookup_df).rewrite(
        df, "items", lambda _, value: value["idf"]
    )
    assert "Exchange" not in physical_plan(
        rewritten_df
    ) and "Join" not in physical_plan(rewritten_df)
    assert_rows(rewritten_df, [([2.0, 1.0, 2.0],), ([],), ([],)])
