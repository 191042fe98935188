"""Tests that train/test splits and folds are exactly sized, unbiased and partition-independent."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, sql_rows
from tocsin.operators import sampling
from tocsin.plans import labels
from tocsin.plans.common_sql import STORED_CTES


@pytest.fixture(scope="module")
def groups(sample) -> dict[object, list[int]]:
    """Return example ids overall and by genre, label and id range, for groups of at least 100."""
    examples = sql_rows(
        sample, f"WITH {STORED_CTES} SELECT id, genre, labels FROM examples ORDER BY id"
    )
    ids_by_group = defaultdict(list)
    for index, (row_id, genre, label_names) in enumerate(examples):
        for group in ["all", ("genre", genre), index // 200, *label_names]:
            ids_by_group[group].append(row_id)
    return {group: ids for group, ids in ids_by_group.items() if len(ids) >= 100}


def assert_samples_fifth_of_each_group(
    sampled_ids: set[int], groups: dict[object, list[int]]
) -> None:
    for ids in groups.values():
        fraction = len(sampled_ids.intersection(ids)) / len(ids)
        assert fraction == pytest.approx(0.2, abs=5 * math.sqrt(0.16 / len(ids)))


def test_holdout_is_representative_20_percent_sample(spark, sample, groups):
    rows = labels.train_test_split(spark, sample).collect()
    test_ids = {row.id for row in rows if row.is_test}
    assert sorted(row.id for row in rows) == groups["all"]
    assert len(test_ids) == math.ceil(len(rows) / 5)
    assert_samples_fifth_of_each_group(test_ids, groups)


def test_each_fold_is_representative_20_percent_sample(spark, sample, groups):
    rows = labels.kfold_assign(spark, sample).collect()
    assert sorted(row.id for row in rows) == groups["all"]
    assert Counter(row.fold for row in rows) == Counter(n % 5 for n in range(len(rows)))
    for fold in range(5):
        assert_samples_fifth_of_each_group(
            {row.id for row in rows if row.fold == fold}, groups
        )


@pytest.mark.parametrize(("size", "held_out"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_train_and_test_rows_are_each_numbered_from_zero(spark, size, held_out):
    expected = [(True, n) for n in range(held_out)] + [
        (False, n) for n in range(size - held_out)
    ]
    assert_rows(
        sampling.with_test_flag(spark.range(size)).select("is_test", "place"), expected
    )


def test_shuffle_order_depends_only_on_seed_and_ids(spark, many_partitions):
    ids_df = spark.range(-250, 250)
    shuffled_rows = sampling.shuffle(ids_df).collect()
    assert_rows(
        sampling.shuffle(ids_df.repartition(3).sortWithinPartitions(F.desc("id"))),
        shuffled_rows,
    )
    assert (
        len(set(sampling.shuffle(ids_df, seed=1).collect()) & set(shuffled_rows)) < 10
    )
