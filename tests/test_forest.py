"""Test every random forest training and scoring path against a recursive reference tree."""

import random
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from tests.support import physical_plan
from tocsin.ml.forest import (
    ForestSettings,
    credits,
    grow_forest,
    model,
    parcels,
    tasks,
    trunks,
)
from tocsin.ml.forest.fitting import bootstrap_counts
from tocsin.ml.forest.routing import Router, Vectors
from tocsin.ml.forest.schedule import Schedule, shuffle_columns
from tocsin.session import create_local_df
from tocsin.sources.scratch import ScratchTable

SCHEMA = "id bigint, labels array<int>, terms array<int>, levels array<smallint>"
N_LABELS = 3
FOREST_SETTINGS = ForestSettings(trees=4, min_splits=(2, 5), seed=3)
VARIANTS = [(4, 2), (4, 5), (2, 2)]


def random_vectors(seed: int, n_rows: int) -> dict[int, list[tuple]]:
    """Generate rows per vocabulary size with noisy term-based labels; a third share one vector."""
    rng = random.Random(seed)
    samples = {30: [], 7: []}
    for n_terms, rows in samples.items():
        for row_id in range(n_rows):
            terms = sorted(rng.sample(range(n_terms), rng.randrange(6)))
            levels = [rng.randint(1, 9) for _ in terms]
            if row_id % 3 == 0:
                terms, levels = [1, 4], [5, 5]
            labels = [
                i for i in range(N_LABELS) if (i in terms) != (rng.random() < 0.2)
            ]
            rows.append((row_id, labels, terms, levels))
    return samples


class ReferenceTree:
    """Recursive decision tree that picks the best split over all candidate terms and thresholds."""

    def __init__(self, sample, schedule, tree, min_split, step=0):
        self.counts = sum(counts for _, counts in sample)
        self.term, self.gains = None, Counter()
        is_pure = set(self.counts) <= {0, self.counts[0]}
        if (
            is_pure
            or len(sample) < min_split
            or all(v == sample[0][0] for v, _ in sample)
        ):
            return
        splits = []
        while not splits:
            splits = [
                (term, (upper + lower) // 2)
                for term in self.candidates(schedule, tree, step)
                for levels in [
                    sorted({v.get(term, 0) for v, _ in sample}, reverse=True)
                ]
                for upper, lower in zip(levels, levels[1:])
            ]
            step += 1

        def partition(split):
            return [
                [r for r in sample if (r[0].get(split[0], 0) > split[1]) == side]
                for side in (0, 1)
            ]

        def purity(rows):
            counts = sum(counts for _, counts in rows)
            return int(counts @ counts) / int(counts[0])

        best = max(
            splits, key=lambda s: purity(partition(s)[0]) + purity(partition(s)[1])
        )
        self.term, self.threshold = best
        self.children = [
            type(self)(rows, schedule, tree, min_split, step)
            for rows in partition(best)
        ]
        self.gains[self.term] = self.impurity() - sum(
            c.impurity() for c in self.children
        )
        for child in self.children:
            self.gains.update(child.gains)

    @staticmethod
    def candidates(schedule, tree, step):
        cycle, block = divmod(step, schedule.steps)
        scale, shift = schedule.shuffle(tree, cycle)
        order = sorted(
            range(schedule.prime), key=lambda t: (scale * t + shift) % schedule.prime
        )
        return order[block * schedule.width :][: schedule.width]

    def impurity(self):
        label_probs = self.counts[1:] / self.counts[0]
        return self.counts[0] * (label_probs * (1 - label_probs)).sum()

    def shares(self, vector):
        if self.term is None:
            return self.counts[1:] / self.counts[0]
        return self.children[vector.get(self.term, 0) > self.threshold].shares(vector)

    def value(self):
        return self.counts[1:] / self.counts[0]

    def credit(self, vector, term):
        if self.term is None:
            return np.zeros(N_LABELS)
        child = self.children[vector.get(self.term, 0) > self.threshold]
        return (child.value() - self.value()) * (self.term == term) + child.credit(
            vector, term
        )


class PerNodeSamplingTree(ReferenceTree):
    """Reference tree that samples candidate terms per node using a callable, not a schedule."""

    @staticmethod
    def candidates(sample_terms, tree, step):
        return sample_terms()


@pytest.fixture(scope="module", params=[30, 7])
def n_terms(request):
    return request.param


@pytest.fixture(scope="module")
def train(spark, n_terms):
    return create_local_df(spark, random_vectors(1, 150)[n_terms], SCHEMA)


@pytest.fixture(scope="module")
def unseen(spark, n_terms):
    return create_local_df(spark, random_vectors(2, 40)[n_terms], SCHEMA).drop("labels")


@pytest.fixture(scope="module")
def plain_trees(train, n_terms):
    df = train.withColumn("tree", F.explode(F.lit(list(range(FOREST_SETTINGS.trees)))))
    samples = defaultdict(list)
    for row in df.withColumn(
        "draws", bootstrap_counts(FOREST_SETTINGS.seed, F.col("tree"))
    ).collect():
        counts = row.draws * np.array([1, *[i in row.labels for i in range(N_LABELS)]])
        if row.draws:
            samples[row.tree].append((dict(zip(row.terms, row.levels)), counts))
    return {
        (tree, min_split): ReferenceTree(
            sample,
            Schedule.for_vocabulary(n_terms, FOREST_SETTINGS.seed),
            tree,
            min_split,
        )
        for tree, sample in samples.items()
        for min_split in FOREST_SETTINGS.min_splits
    }


def assert_scores_match_reference(forest, test_df, reference_trees):
    vectors = {row.id: dict(zip(row.terms, row.levels)) for row in test_df.collect()}
    scored = forest.score_variants(test_df, VARIANTS).collect()
    assert len(scored) == len(vectors) * len(VARIANTS)
    for row in scored:
        n_trees, min_split = VARIANTS[row.variant]
        trees = [reference_trees[tree, min_split] for tree in range(n_trees)]
        expected = np.mean([tree.shares(vectors[row.id]) for tree in trees], axis=0)
        assert row.scores == pytest.approx(expected, abs=1e-8)


def assert_gains_match_reference(forest, reference_trees):
    expected = Counter()
    for (_, min_split), tree in reference_trees.items():
        if min_split == 2:
            expected.update(tree.gains)
    actual = {row.term_index: float(row.gain) for row in forest.gains().collect()}
    assert actual == pytest.approx(dict(expected), abs=1e-6)


def assert_contributions_match_reference(forest, test_df, reference_trees):
    trees = [reference_trees[tree, 2] for tree in range(FOREST_SETTINGS.trees)]
    vectors = {row.id: dict(zip(row.terms, row.levels)) for row in test_df.collect()}
    requested_labels = F.slice(F.lit([2, 0, 1]), 1, (F.col("id") % 4).cast("int"))
    contributions_df = forest.credit(test_df.withColumn("labels", requested_labels))
    assert "Exchange" not in physical_plan(contributions_df)
    rows = contributions_df.collect()
    assert sorted(row.id for row in rows) == sorted(vectors)
    for row in rows:
        vector = vectors[row.id]
        for label, base_score, actual in zip(
            row.labels, row.bases, row.credits, strict=True
        ):
            by_term = [
                [tree.credit(vector, term)[label] for tree in trees] for term in vector
            ]
            assert actual == pytest.approx(list(map(np.mean, by_term)), abs=1e-7)
            assert base_score == pytest.approx(
                np.mean([tree.value()[label] for tree in trees])
            )


def test_single_task_trees_match_reference(train, unseen, plain_trees, n_terms):
    forest = grow_forest(train, N_LABELS, n_terms, FOREST_SETTINGS)
    assert forest.chains is None
    assert "Exchange" not in physical_plan(forest.score(unseen))
    assert_scores_match_reference(forest, unseen, plain_trees)
    assert_gains_match_reference(forest, plain_trees)
    assert_contributions_match_reference(forest, unseen, plain_trees)


def test_skips_distributed_splits_when_samples_fit_in_task(
    train, unseen, plain_trees, n_terms
):
    forest = grow_forest(
        train, N_LABELS, n_terms, replace(FOREST_SETTINGS, task_load=700)
    )
    assert forest.chains is None
    assert_scores_match_reference(forest, unseen, plain_trees)


def test_multiple_trees_per_task_match_reference(
    spark, train, unseen, plain_trees, n_terms
):
    n_trees = FOREST_SETTINGS.trees * spark.sparkContext.defaultParallelism
    forest = grow_forest(
        train, N_LABELS, n_terms, replace(FOREST_SETTINGS, trees=n_trees)
    )
    assert forest.layout.n_bundles < n_trees
    assert_scores_match_reference(forest, unseen, plain_trees)


def test_forest_above_broadcast_threshold_matches_reference(
    train, unseen, plain_trees, n_terms, monkeypatch
):
    monkeypatch.setattr(model, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(model, "SHARD_LOAD", 200)
    forest = grow_forest(train.repartition(3), N_LABELS, n_terms, FOREST_SETTINGS)
    assert "Exchange" not in physical_plan(forest.score(unseen))
    assert_scores_match_reference(forest, unseen, plain_trees)
    monkeypatch.setattr(credits, "BLOCK_BYTES", 1)
    monkeypatch.setattr(tasks, "_SLICE_LOAD", 32)
    assert_contributions_match_reference(forest, unseen, plain_trees)
    monkeypatch.setattr(model, "STREAMED_BYTES", 0)
    assert "CoGroups" in physical_plan(replace(forest).score(unseen))
    assert_scores_match_reference(replace(forest), unseen, plain_trees)


def test_distributed_splits_of_oversized_nodes_match_reference(
    train, unseen, plain_trees, n_terms, monkeypatch
):
    monkeypatch.setattr(trunks, "STEPS_PER_DRAFT", 5)
    monkeypatch.setattr(tasks, "GROUP_MEMBERS", 10)
    row_counts = []

    def scratch_table_spy(df):
        table = ScratchTable(df)
        row_counts.append(table.rows.count())
        return table

    monkeypatch.setattr(trunks, "ScratchTable", scratch_table_spy)
    forest = grow_forest(
        train, N_LABELS, n_terms, replace(FOREST_SETTINGS, task_load=195)
    )
    assert (
        forest.layout.tiers == len(row_counts) > 1 and max(row_counts) <= train.count()
    )
    assert "Exchange" not in physical_plan(forest.score(unseen))
    assert forest.bundles.count() > forest.bundles.select("bundle").distinct().count()
    assert not forest.chains.where(F.col("votes").isNotNull()).isEmpty()
    assert not forest.chains.where(F.size("split_terms") > 1).isEmpty()
    assert_scores_match_reference(forest, unseen, plain_trees)
    assert_gains_match_reference(forest, plain_trees)
    assert_contributions_match_reference(forest, unseen, plain_trees)
    monkeypatch.setattr(model, "fits_broadcast", lambda chains: False)
    assert_scores_match_reference(replace(forest), unseen, plain_trees)


def test_training_in_waves_preserves_scores_and_cleans_up_shuffle_files(
    spark, monkeypatch
):
    rng = random.Random(7)
    terms = [sorted(rng.sample(range(100), 40)) for _ in range(2_000)]
    rows = [
        (i, [ids[0] % 3], ids, rng.sample(range(1, 30_000), 40))
        for i, ids in enumerate(terms)
    ]
    vectors = create_local_df(spark, rows, SCHEMA).coalesce(1)
    settings = ForestSettings(trees=2)

    def find_large_shuffle_files() -> set[Path]:
        local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
        files = local_dir.glob("blockmgr-*/*/shuffle_*.data")
        return {
            file for file in files if file.exists() and file.stat().st_size > 100_000
        }

    baseline = grow_forest(vectors, N_LABELS, 100, settings)
    monkeypatch.setattr(parcels, "wave_tasks", lambda spark: 1)
    files_before = find_large_shuffle_files()
    forest = grow_forest(vectors, N_LABELS, 100, replace(settings, task_load=40_000))
    assert find_large_shuffle_files() <= files_before
    assert forest.chains is not None
    assert forest.score(vectors).collect() == baseline.score(vectors).collect()


def test_router_traverses_long_chain_in_one_step():
    depth = 20_000
    chain = {"tree": 0, "node": 0, "votes": None, "children": range(1, depth + 3)}
    chain |= {"split_terms": [*range(depth), 7], "thresholds": [5] * depth + [2]}
    upper_tree = tasks.Crown.of([chain], 1, 1)
    rows = pa.table(
        {"terms": [[7], [7], [7], [7, 9], []], "levels": [[6], [5], [2], [3, 6], []]}
    )
    args = Vectors.of(rows), np.arange(5), np.zeros(5, int)
    router = Router(upper_tree.splits)
    assert upper_tree.exits[router.leaves(*args)].tolist() == [
        8,
        depth + 1,
        depth + 2,
        10,
        depth + 2,
    ]
    assert len(list(router.steps_on_held_terms(*args))) == 1


def test_scores_approximate_forest_with_independent_row_and_feature_sampling(spark):
    rng, n_terms, n_trees = random.Random(5), 30, 200
    train, test = (random_vectors(seed, 40)[n_terms] for seed in (1, 2))

    def fit_tree() -> ReferenceTree:
        sample = []
        for row_index, weight in Counter(
            rng.choices(range(len(train)), k=len(train))
        ).items():
            _, labels, terms, levels = train[row_index]
            counts = weight * np.array([1, *[i in labels for i in range(N_LABELS)]])
            sample.append((dict(zip(terms, levels)), counts))
        return PerNodeSamplingTree(
            sample, lambda: rng.sample(range(n_terms), 5), None, 2
        )

    trees = [fit_tree() for _ in range(n_trees)]
    vectors = [dict(zip(terms, levels)) for *_, terms, levels in test]
    expected = np.mean(
        [[tree.shares(vector) for vector in vectors] for tree in trees], axis=0
    )
    settings = ForestSettings(trees=n_trees)
    forest = grow_forest(
        create_local_df(spark, train, SCHEMA), N_LABELS, n_terms, settings
    )
    scored = forest.score(create_local_df(spark, test, SCHEMA).drop("labels")).collect()
    # From sampling noise alone, two means of 200 votes differ by at most 0.04 on average.
    assert np.abs([row.scores for row in sorted(scored)] - expected).mean() < 0.04


def test_counts_above_16_bits_do_not_overflow(spark):
    is_odd = F.col("id") % 2 == 1
    vectors = spark.range(150_000).select(
        "id",
        F.when(is_odd, F.lit([0, 1])).otherwise(F.lit([1])).alias("labels"),
        F.lit([0]).alias("terms"),
        F.array(is_odd.cast("int") + 1).cast("array<smallint>").alias("levels"),
    )
    forest = grow_forest(vectors, 2, 1, ForestSettings(trees=1))
    scored = forest.score(vectors.where("id < 2").drop("labels")).collect()
    assert {row.id: row.scores for row in scored} == {0: [0, 1], 1: [1, 1]}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_single_row_and_empty_training_sets(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(model, "BROADCAST_BYTES", broadcast_bytes)
    df = create_local_df(spark, [(1, [1], [], [])], SCHEMA)
    for train_df, expected in [(df, [0, 1]), (df.limit(0), [0, 0])]:
        forest = grow_forest(train_df, 2, 0, ForestSettings(trees=20))
        assert (
            forest.score(df.union(df).drop("labels")).collect() == [(1, expected)] * 2
        )


@pytest.mark.parametrize("rate", [1.0, 0.1])
def test_bootstrap_counts_follow_poisson_distribution(spark, rate):
    counts = [
        bootstrap_counts(0, F.lit(tree), rate).alias(name)
        for tree, name in enumerate("ab")
    ]
    counts_df = spark.range(200_000).select(*counts)
    row = counts_df.agg(
        F.avg("a"), F.var_pop("a"), F.avg(F.signum("a")), F.corr("a", "b")
    ).first()
    assert list(row) == pytest.approx([rate, rate, 1 - np.exp(-rate), 0], abs=0.015)


def test_spark_and_python_term_permutations_match(spark):
    schedule = Schedule.for_vocabulary(10_000, seed=-5)
    assert (schedule.prime, schedule.width, schedule.steps) == (10_007, 100, 101)
    columns = shuffle_columns(-5, F.col("id"), F.col("id") * 3, F.lit(schedule.prime))
    for tree, *coefficients in spark.range(20).select("id", *columns).collect():
        assert tuple(coefficients) == schedule.shuffle(tree, tree * 3)


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        ForestSettings(min_splits=(1,))


def test_peak_training_memory_per_feature_value_is_bounded():
    n = 20_000
    width = 100
    rng = np.random.default_rng(0)
    offsets = np.arange(n + 1) * width
    terms = np.tile(np.arange(width, dtype=np.int32), n)
    levels = rng.integers(1, 3, n).astype(np.int16)
    columns = {
        "trees": [[0]] * n,
        "draws": [[1]] * n,
        "labels": (levels[:, None] - 1).tolist(),
    }
    columns |= dict.fromkeys(["bundle", "node", "step"], [0] * n)
    columns["terms"] = pa.ListArray.from_arrays(offsets, terms)
    columns["levels"] = pa.ListArray.from_arrays(offsets, levels.repeat(width))
    tracemalloc.start()
    try:
        tasks.grow_bundle(2, Schedule.for_vocabulary(10_000, 0), [2], pa.table(columns))
        assert tracemalloc.get_traced_memory()[1] < 30 * n * width
    finally:
        tracemalloc.stop()


def noisy_examples(n: int, n_labels: int) -> pa.Table:
    """Generate randomly labeled rows for one tree, each with term 0 and one of 99 other terms."""
    rng = np.random.default_rng(0)
    offsets = np.arange(n + 1) * 2
    terms = np.column_stack([np.zeros(n), rng.integers(1, 100, n)]).astype(np.int32)
    columns = {"trees": [[0]] * n, "draws": [[1]] * n}
    columns |= dict.fromkeys(["bundle", "node", "step"], [0] * n)
    columns["labels"] = rng.integers(n_labels, size=(n, 1)).tolist()
    columns["terms"] = pa.ListArray.from_arrays(offsets, terms.ravel())
    columns["levels"] = pa.ListArray.from_arrays(
        offsets, rng.integers(1, 32_000, 2 * n, np.int16)
    )
    return pa.table(columns)


def test_serialized_tree_size_per_node_is_bounded():
    bundle = tasks.grow_bundle(
        3, Schedule.for_vocabulary(100, 0), [2], noisy_examples(3_000, 3)
    )
    (subtrees,) = tasks.read_branches(bundle)
    assert bundle.nbytes < 4 * len(subtrees.low)


def test_legacy_raw_array_format_matches_reference(
    spark, train, unseen, plain_trees, n_terms
):
    forest = grow_forest(train, N_LABELS, n_terms, FOREST_SETTINGS)
    table = forest.bundles.toArrow()
    legacy_table = table.select(
        ["bundle", "n_bytes", "trees", "tops", "terms", "gains"]
    )
    for name in ("feature", "threshold", "low", "ballots", "votes", "draws"):
        arrays = [
            getattr(subtrees, name).tobytes() for subtrees in tasks.read_branches(table)
        ]
        legacy_table = legacy_table.append_column(name, pa.array(arrays))
    legacy_forest = replace(forest, bundles=spark.createDataFrame(legacy_table))
    assert_scores_match_reference(legacy_forest, unseen, plain_trees)


def test_limits_samples_per_wave_once_cores_are_saturated(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    deliver = parcels.deliver
    wave_counts = []

    def deliver_spy(waves, *args):
        waves = list(waves)
        wave_counts.append(len(waves))
        return deliver(waves, *args)

    monkeypatch.setattr(parcels, "deliver", deliver_spy)
    vectors = create_local_df(
        spark, [(i, [i % 2], [i % 2], [1]) for i in range(100)], SCHEMA
    )
    # task_load is chosen so that each tree's bootstrap sample just fills one task.
    forest = grow_forest(
        vectors.coalesce(1), 2, 2, ForestSettings(trees=12 + cores, task_load=317)
    )
    assert wave_counts[0] >= (12 + cores) / (max(cores, parcels.WAVE_SAMPLES) + 1)
    assert {tuple(row.scores) for row in forest.score(vectors).collect()} == {
        (1, 0),
        (0, 1),
    }


def test_longer_schedule_trains_subtrees_in_fewer_groups(monkeypatch):
    monkeypatch.setattr(tasks, "GROUP_MEMBERS", 100)
    rows = noisy_examples(800, 3).drop_columns("node")
    rows = rows.append_column("node", pa.array(np.arange(800) // 50))
    short, long = (Schedule.for_vocabulary(steps**2, 0) for steps in (128, 512))
    assert [
        len(tasks.grow_bundle(3, schedule, [2], rows)) for schedule in (short, long)
    ] == [8, 2]


def test_chunked_split_evaluation_produces_same_tree(monkeypatch):
    args = 3, Schedule.for_vocabulary(100, 0), [2], noisy_examples(500, 3)
    expected = tasks.grow_bundle(*args)
    monkeypatch.setattr("tocsin.ml.forest.grower._RATED_COUNTS", 24)
    assert tasks.grow_bundle(*args) == expected
