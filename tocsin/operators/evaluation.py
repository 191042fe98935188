"""Evaluation metrics for multi-label predictions.

All functions take *outcomes*: one row per evaluated text, with the distinct positive labels in the
``truth`` and ``predicted`` arrays. Labels may be names or numbers.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.metrics import f1_score, quality_measures, safe_divide

BOOTSTRAP_SAMPLES = 4_000
_COUNT_COLUMNS = ("tp", "fp", "fn")


def with_confusion_counts(outcomes: DataFrame) -> DataFrame:
    """Add each row's true positive, false positive and false negative counts."""
    tp = F.col("tp")
    return outcomes.withColumn(
        "tp", F.size(F.array_intersect("truth", "predicted"))
    ).withColumns({"fp": F.size("predicted") - tp, "fn": F.size("truth") - tp})


def overall_metrics(outcomes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute row count, exact matches, confusion counts, subset accuracy and micro F1 per group.

    Uses a single aggregation, so it also supports streaming input.
    """
    totals = (
        with_confusion_counts(outcomes)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("judged"),
            F.count_if(F.col("fp") + F.col("fn") == 0).alias("exact_matches"),
            *[F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
        )
    )
    return totals.withColumns(
        {
            "subset_accuracy": safe_divide(F.col("exact_matches"), F.col("judged")),
            "micro_f1": f1_score(*map(F.col, _COUNT_COLUMNS)),
        }
    )


def label_counts(outcomes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp`` and ``fn`` per group and ``label``, exploding only positive labels."""
    in_truth = F.array_contains("truth", F.col("label"))
    in_prediction = F.array_contains("predicted", F.col("label"))
    return (
        outcomes.withColumn("label", F.explode(F.array_union("truth", "predicted")))
        .groupBy(*group_cols, "label")
        .agg(
            F.count_if(in_truth & in_prediction).alias("tp"),
            F.count_if(~in_truth).alias("fp"),
            F.count_if(~in_prediction).alias("fn"),
        )
    )


def label_report(
    outcomes: DataFrame, labels: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and support for each row of ``labels``.

    ``labels`` must have ``group_cols`` and ``label``. Labels absent from ``outcomes`` are included.
    """
    tp, fp, fn = map(F.col, _COUNT_COLUMNS)
    return (
        labels.join(label_counts(outcomes, group_cols), [*group_cols, "label"], "left")
        .fillna(0, list(_COUNT_COLUMNS))
        .withColumns(quality_measures(tp, fp, fn) | {"support": tp + fn})
    )


def report_averages(
    outcomes: DataFrame, report: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the micro, macro, weighted and samples averages for a :func:`label_report`."""
    row_metrics = quality_measures(*map(F.col, _COUNT_COLUMNS))
    sample_averages = (
        with_confusion_counts(outcomes)
        .groupBy(*group_cols)
        .agg(
            *[
                F.avg(value).alias(f"samples_{name}")
                for name, value in row_metrics.items()
            ]
        )
    )
    weight = F.col("support")
    support = F.zeroifnull(F.sum("support"))
    averages = {
        "micro": quality_measures(*map(F.sum, _COUNT_COLUMNS)),
        "macro": {name: F.avg(name) for name in row_metrics},
        "weighted": {
            name: safe_divide(F.sum(F.col(name) * weight), support)
            for name in row_metrics
        },
        "samples": {name: F.max(f"samples_{name}") for name in row_metrics},
    }

    def build_average_row(average: str) -> Column:
        values = [
            F.zeroifnull(value).alias(name) for name, value in averages[average].items()
        ]
        return F.struct(
            F.lit(average).alias("average"), *values, support.alias("support")
        )

    return (
        report.unionByName(sample_averages, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(F.array(*map(build_average_row, averages)).alias("rows"))
        .select(*group_cols, F.inline("rows"))
    )


def label_confusions(outcomes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count how often false positive ``added`` co-occurs with false negative ``missed``.

    ``share`` is that count as a fraction of all rows with the false negative. Pairs are generated
    once per distinct error pattern, not once per row.
    """
    false_negatives = (
        outcomes.groupBy(
            *group_cols,
            F.array_except("truth", "predicted").alias("missed"),
            F.array_except("predicted", "truth").alias("added"),
        )
        .agg(F.count("*").alias("judged"))
        .withColumn("missed", F.explode("missed"))
    )
    totals = false_negatives.groupBy(*group_cols, "missed").agg(
        F.sum("judged").alias("all_misses")
    )
    return (
        false_negatives.withColumn("added", F.explode("added"))
        .groupBy(*group_cols, "missed", "added")
        .agg(F.sum("judged").alias("judged"))
        .join(totals, [*group_cols, "missed"])
        .withColumn("share", F.col("judged") / F.col("all_misses"))
        .drop("all_misses")
    )


def f1_intervals(
    outcomes: DataFrame,
    group_cols: Sequence[str],
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute micro F1 per group with a row-level bootstrap confidence interval.

    F1 depends only on each row's true positive and error counts, so rows are first aggregated into
    a histogram of those two values. Sampling from its few bins is equivalent to resampling rows,
    and the cost is independent of the row count.
    """
    histogram = (
        with_confusion_counts(outcomes)
        .groupBy(*group_cols, "tp", (F.col("fp") + F.col("fn")).alias("mistakes"))
        .agg(F.count("*").alias("judged"))
    )
    group_cols, tail_prob, n_resamples = (
        list(group_cols),
        (1 - confidence) / 2,
        BOOTSTRAP_SAMPLES,
    )

    def bootstrap_f1(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["tp", "mistakes"])
        freqs = pdf["judged"].to_numpy()
        twice_tp = 2 * pdf["tp"].to_numpy(np.int64)
        draws = np.random.default_rng(seed).multinomial(
            freqs.sum(), freqs / freqs.sum(), n_resamples
        )
        counts = np.vstack([freqs, draws])
        f1 = (
            counts
            @ twice_tp
            / np.maximum(counts @ (twice_tp + pdf["mistakes"].to_numpy()), 1)
        )
        low, high = np.quantile(f1[1:], [tail_prob, 1 - tail_prob])
        group_key = pdf[group_cols].head(1)
        return group_key.assign(
            judged=freqs.sum(), micro_f1=f1[0], f1_low=low, f1_high=high
        )

    schema = histogram.select(*group_cols, "judged").schema.toDDL()
    return histogram.groupBy(*group_cols).applyInPandas(
        bootstrap_f1, f"{schema}, micro_f1 double, f1_low double, f1_high double"
    )
