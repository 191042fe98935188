"""Multi-label ridge logistic regression, used as a baseline for the forest.

MLlib would fit the labels one by one and rescale the features, which slows convergence on rare
terms. Here one pass over the examples computes the gradients for all labels.

Every term is fitted. Coefficients of the terms with the highest total weight are broadcast for each
pass. Any remaining coefficients are stored in a table, and the two sets are optimized alternately
until convergence (block coordinate descent).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.ml.forest.branches import flatten_list_column
from tocsin.ml.lbfgs import MAX_PASSES, TOLERANCE, minimize
from tocsin.ml.training_set import TrainingSet
from tocsin.operators.joins import lookup_join
from tocsin.operators.labels import label_indices, names_literal
from tocsin.operators.ranking import number_rows
from tocsin.operators.tfidf import vectorize
from tocsin.session import create_local_df
from tocsin.sources.scratch import ScratchTable, materialize

PENALTY = 0.0005

# Maximum number of coefficients per label to broadcast; the driver collects their gradients on
# every pass. This affects the execution plan, not the optimum.
SHARED_FEATURES = 1 << 15

# Labels are fitted in groups whose coefficients stay within this size, since they are broadcast.
GROUP_BYTES = 32 << 20

_INTERCEPT = 0
_COEFFICIENTS_SCHEMA = "feature bigint, first_label bigint, values array<double>"


@dataclass(frozen=True)
class LinearClassifier:
    """A fitted model: ``features`` indexes the terms; ``coefficients`` is split by label group."""

    labels: list[str]
    vocabulary: DataFrame
    features: DataFrame
    coefficients: DataFrame

    @classmethod
    def fit(
        cls, data: TrainingSet, vocabulary: DataFrame, penalty: float = PENALTY
    ) -> Self:
        """Minimize mean log loss plus ``penalty`` times the squared term coefficients.

        ``vocabulary`` is a materialized table with ``term`` and ``idf`` columns.
        """
        spark = data.examples.sparkSession
        examples = data.examples
        n = data.size
        weights = materialize(vectorize(examples.select("id", "terms"), vocabulary))
        term_totals = weights.groupBy("term").agg(F.sum("weight").alias("mass"))
        order = [F.desc("mass"), "term"]
        features = number_rows(
            term_totals, order, "feature", start=_INTERCEPT + 1
        ).drop("mass")
        n_features = features.count() + 1
        n_shared = min(n_features, SHARED_FEATURES)
        targets = examples.select(
            "id", label_indices(F.col("labels"), data.labels).alias("labels")
        )
        design_matrix = _build_design_matrix(examples.select("id"), weights, features)
        entry = F.struct("feature", "weight")
        is_shared = F.col("feature") < n_shared
        rows = materialize(
            design_matrix.groupBy("id")
            .agg(
                F.collect_list(F.when(is_shared, entry)).alias("entries"),
                F.collect_list(F.when(~is_shared, entry)).alias("rare"),
            )
            .join(targets, "id")
            .select("id", "labels", "entries.feature", "entries.weight", "rare")
        )
        label_counts = dict(
            rows.select(F.explode("labels")).groupBy("col").count().collect()
        )

        coef_dfs = [create_local_df(spark, [], _COEFFICIENTS_SCHEMA)]
        for group in batched(
            range(len(data.labels)), max(GROUP_BYTES // (8 * n_shared), 1)
        ):
            priors = np.array(
                [label_counts.get(label, 0) / max(n, 1) for label in group]
            )
            problem = _TrainingProblem(
                rows, n, n_shared, np.array(group), priors, penalty
            )
            if n_shared < n_features:
                coef_dfs.append(_fit_alternating(problem))
            else:
                coef_dfs.append(
                    _store_coefficients(spark, _fit_shared(problem), group[0])
                )
        return cls(data.labels, vocabulary, features, reduce(DataFrame.union, coef_dfs))

    def probabilities(self, documents: DataFrame) -> DataFrame:
        """Predict a ``probability`` for each analyzed document and ``category_name``."""
        keys = documents.drop("terms")
        design_matrix = _build_design_matrix(
            keys, vectorize(documents, self.vocabulary), self.features
        )
        return _compute_margins(design_matrix, self.coefficients).select(
            *keys.columns,
            F.get(names_literal(self.labels), "label").alias("category_name"),
            _probability().alias("probability"),
        )


class _TrainingProblem(NamedTuple):
    """Inputs for fitting one label group: ``n`` example ``rows`` with shared and rare features."""

    rows: DataFrame
    n: int
    n_shared: int
    labels: np.ndarray
    shares: np.ndarray
    penalty: float


def _compute_margins(design_matrix: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Compute the ``margin`` for each document and ``label`` from the given coefficients."""
    label = (F.col("first_label") + F.col("at")).cast("int").alias("label")
    return (
        lookup_join(design_matrix, coefficients, ["feature"])
        .select("*", F.posexplode("values").alias("at", "value"))
        .groupBy(*design_matrix.drop("feature", "weight").columns, label)
        .agg(F.sum(F.col("weight") * F.col("value")).alias("margin"))
    )


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("margin")))


def _fit_alternating(problem: _TrainingProblem) -> DataFrame:
    """Alternately solve for the shared coefficients and update the rare ones until convergence.

    Each update divides the gradient by an upper bound on the curvature, so it cannot overshoot. For
    rare terms the penalty dominates that curvature, so few iterations are needed.
    """
    spark = problem.rows.sparkSession
    n = problem.n
    ridge = 2 * problem.penalty
    first_label = int(problem.labels[0])
    label_positions = range(len(problem.labels))
    weight = F.col("weight")
    has_rare = F.size("rare") > 0
    rare_df = problem.rows.where(has_rare)
    shared_only_df = problem.rows.where(~has_rare)
    rare_weight_sum = F.aggregate("rare.weight", F.lit(0.0), lambda acc, x: acc + x)
    values = [F.zeroifnull(F.get("values", i)) for i in label_positions]
    gradients = [F.col("pulls")[i] / n + ridge * values[i] for i in label_positions]
    curvature = F.col("bend") / n + ridge

    def weighted_sums(array_col: str) -> Column:
        return F.array(*[F.sum(weight * F.col(array_col)[i]) for i in label_positions])

    rare_coefs = create_local_df(spark, [], _COEFFICIENTS_SCHEMA)
    subproblem = problem
    shared_coefs = None
    scratch = None
    for _ in range(MAX_PASSES):
        shared_coefs = _fit_shared(subproblem, shared_coefs)
        updated_coefs = materialize(
            _compute_residuals(
                subproblem.rows.where(has_rare), problem.labels, shared_coefs
            )
            .withColumn("mass", rare_weight_sum)
            .select("residuals", "mass", F.inline("rare"))
            .groupBy("feature")
            .agg(
                weighted_sums("residuals").alias("pulls"),
                F.sum(weight * F.col("mass") / 4).alias("bend"),
            )
            .join(rare_coefs, "feature", "left")
            .select(
                "feature",
                F.lit(first_label).cast("long").alias("first_label"),
                F.array(
                    *[values[i] - gradients[i] / curvature for i in label_positions]
                ).alias("values"),
                F.array(*gradients).cast("array<float>").alias("gradients"),
            )
        )
        squared_norms = updated_coefs.agg(
            *[F.sum(F.col("gradients")[i] ** 2) for i in label_positions]
        ).first()
        if max(squared_norms) <= (TOLERANCE * ridge) ** 2:
            return _store_coefficients(spark, shared_coefs, first_label).union(
                rare_coefs
            )
        rare_coefs = updated_coefs.select(rare_coefs.columns)
        offsets = (
            lookup_join(rare_df.select("id", F.inline("rare")), rare_coefs, ["feature"])
            .groupBy("id")
            .agg(weighted_sums("values").alias("offsets"))
        )
        rows_with_offsets = rare_df.join(offsets, "id").unionByName(
            shared_only_df, allowMissingColumns=True
        )
        if scratch:
            scratch.release()
        scratch = ScratchTable(rows_with_offsets)
        subproblem = problem._replace(rows=scratch.rows)
    raise RuntimeError(f"the linear model did not converge in {MAX_PASSES} turns")


def _build_design_matrix(
    keys: DataFrame, weights: DataFrame, features: DataFrame
) -> DataFrame:
    """Build the sparse design matrix. Even an empty document has one entry, the intercept."""
    intercepts = keys.withColumns(
        {"feature": F.lit(_INTERCEPT).cast("long"), "weight": F.lit(1.0)}
    )
    terms = lookup_join(weights, features, ["term"]).select(*intercepts.columns)
    return terms.union(intercepts)


def _store_coefficients(
    spark: SparkSession, values: np.ndarray, first_label: int
) -> DataFrame:
    n_features, n_labels = values.shape
    columns = {
        "feature": np.arange(n_features),
        "first_label": np.full(n_features, first_label),
        "values": pa.ListArray.from_arrays(
            np.arange(n_features + 1) * n_labels, values.ravel()
        ),
    }
    return materialize(spark.createDataFrame(pa.table(columns), _COEFFICIENTS_SCHEMA))


def _fit_shared(
    problem: _TrainingProblem, start: np.ndarray | None = None
) -> np.ndarray:
    """Fit shared coefficients by feature and label. Constant labels get an infinite intercept."""
    rows, n, n_features, labels, priors, penalty = problem
    values = np.zeros((n_features, len(labels)))
    with np.errstate(divide="ignore"):
        values[_INTERCEPT] = np.log(priors) - np.log(1 - priors)
    varies = np.isfinite(values[_INTERCEPT])
    if varies.any():
        ridge = np.full((n_features, 1), 2 * penalty)
        ridge[_INTERCEPT] = 0
        curvature = ridge + np.zeros(varies.sum())
        curvature[_INTERCEPT] = (priors * (1 - priors))[varies] / 4
        rows = rows.drop("id", "rare")

        def objective(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            loss, gradient = _log_loss(rows, labels, varies, point)
            return (
                loss / n + (ridge * point**2).sum(axis=0) / 2,
                gradient / n + ridge * point,
            )

        start = values if start is None else start
        values[:, varies] = minimize(objective, start[:, varies], curvature)
    return values


def _compute_residuals(
    rows: DataFrame, labels: np.ndarray, point: np.ndarray
) -> DataFrame:
    """Return each example's ``rare`` entries and per-label residuals (probability minus target)."""
    iter_label_margins = _make_margin_function(labels, np.ones(len(labels), bool))

    def with_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            residuals = [
                np.exp(-np.logaddexp(0, -margin)) - target
                for margin, target, *_ in iter_label_margins(pa.table(batch), point)
            ]
            offsets = np.arange(len(batch) + 1) * len(labels)
            residual_lists = pa.ListArray.from_arrays(
                offsets, np.column_stack(residuals).ravel()
            )
            yield batch.select(["rare"]).append_column("residuals", residual_lists)

    schema = rows.select(
        "rare", F.lit(None).cast("array<double>").alias("residuals")
    ).schema
    return rows.mapInArrow(with_residuals, schema)


def _make_margin_function(labels: np.ndarray, label_mask: np.ndarray) -> Callable:
    """Build an executor-side function that yields margins and targets for each selected label.

    Each result also includes the row, feature and weight of every design matrix entry.
    """

    def iter_label_margins(table: pa.Table, point: np.ndarray) -> Iterator[tuple]:
        (row, feature), weight = (
            flatten_list_column(table["feature"]),
            flatten_list_column(table["weight"])[1],
        )
        labelled_row, label = flatten_list_column(table["labels"])
        offsets = np.zeros((len(labels), len(table)))
        if "offsets" in table.column_names:
            offset_row, offset = flatten_list_column(table["offsets"].fill_null([]))
            offsets[np.arange(len(offset)) % len(labels), offset_row] = offset
        for values, label_id, offset in zip(
            point.T.copy(), labels[label_mask], offsets[label_mask]
        ):
            margin = np.bincount(row, values[feature] * weight) + offset
            target = np.bincount(labelled_row[label == label_id], minlength=len(table))
            yield margin, target, row, feature, weight

    return iter_label_margins


def _log_loss(
    rows: DataFrame, group: np.ndarray, varies: np.ndarray, point: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each non-constant label's total loss and gradient at ``point`` in a single pass."""
    broadcast_coefs = rows.sparkSession.sparkContext.broadcast(point)
    labels = group[varies]
    iter_label_margins = _make_margin_function(group, varies)
    label_cols = [f"label_{label}" for label in labels]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(labels), len(broadcast_coefs.value) + 1))
        for batch in batches:
            label_margins = iter_label_margins(pa.table(batch), broadcast_coefs.value)
            for total, (margin, target, row, feature, weight) in zip(
                sums, label_margins
            ):
                softplus = np.logaddexp(0, margin)
                np.add.at(
                    total, feature, (np.exp(margin - softplus) - target)[row] * weight
                )
                total[-1] += (softplus - target * margin).sum()
        nonzero_slots = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_slots, *sums[:, nonzero_slots]], names=["slot", *label_cols]
        )

    schema = ", ".join(["slot bigint", *[f"{name} double" for name in label_cols]])
    totals = (
        rows.mapInArrow(aggregate_partition, schema)
        .groupBy("slot")
        .sum(*label_cols)
        .toArrow()
    )
    broadcast_coefs.destroy()
    sums = np.zeros((len(point) + 1, len(labels)))
    sums[totals["slot"].to_numpy()] = np.column_stack(totals.columns[1:])
    return sums[-1], sums[:-1]
