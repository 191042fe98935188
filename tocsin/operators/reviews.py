"""Evaluation of earlier models from spot-check reviews, whose flags use the model's label order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.arrays import after, positions_where
from tocsin.functions.labels import display_name, is_on
from tocsin.functions.metrics import f1_score
from tocsin.operators.dedup import drop_duplicates, last_per_key
from tocsin.operators.joins import lookup_join
from tocsin.operators.ranking import running_totals
from tocsin.sources.scratch import materialize

SCORE_BANDS = 10


def model_labels(models: DataFrame) -> DataFrame:
    """Return one row per model and ``category_name``, with its 1-based position as ``label``."""
    exploded_labels = F.posexplode("category_names").alias("label", "category_name")
    return models.select("model_id", exploded_labels).withColumn(
        "label", F.col("label") + 1
    )


def model_label_counts(models: DataFrame) -> DataFrame:
    """Return each model's label count as ``n_flags``, the array length of a valid review."""
    return models.select("model_id", F.size("category_names").alias("n_flags"))


def distinct_reviews(reviews: DataFrame, judged: str = "predicted_flags") -> DataFrame:
    """Return distinct reviews where ``true_flags`` and ``judged`` have equal length ``n_flags``."""
    aligned = reviews.where(F.array_size("true_flags") == F.array_size(judged))
    return drop_duplicates(aligned, "review_id").withColumn(
        "n_flags", F.size("true_flags")
    )


def valid_reviews(
    reviews: DataFrame, models: DataFrame, judged: str = "predicted_flags"
) -> DataFrame:
    """Return the distinct reviews that have one flag for each label of a known model."""
    deduplicated = distinct_reviews(reviews, judged)
    return lookup_join(
        deduplicated, model_label_counts(models), ["model_id", "n_flags"], "left_semi"
    )


def as_outcomes(reviews: DataFrame) -> DataFrame:
    """Add ``truth`` and ``predicted`` arrays with the positions of the positive flags."""
    return reviews.withColumns(
        {
            "truth": positions_where(F.col("true_flags"), is_on),
            "predicted": positions_where(F.col("predicted_flags"), is_on),
        }
    )


def _mismatched_indices() -> Column:
    mismatches = F.zip_with(
        "true_flags", "predicted_flags", lambda a, b: is_on(a) != is_on(b)
    )
    return positions_where(mismatches, lambda is_mismatch: is_mismatch)


def subset_accuracy(reviews: DataFrame, models: DataFrame) -> DataFrame:
    """Compute valid and skipped review counts and subset accuracy per model, even if unreviewed."""
    n_flags = F.array_size("true_flags")
    counts_by_width = (
        reviews.select(
            "review_id",
            "model_id",
            F.when(n_flags == F.array_size("predicted_flags"), n_flags).alias("width"),
            (F.array_size(_mismatched_indices()) == 0).alias("is_exact"),
        )
        .distinct()
        .groupBy("model_id", "width")
        .agg(F.count("*").alias("judged"), F.count_if("is_exact").alias("exact"))
    )
    is_valid = F.col("width").eqNullSafe(F.col("n_flags")).cast("int")
    totals = {
        "reviews": is_valid * F.col("judged"),
        "skipped": (1 - is_valid) * F.col("judged"),
        "exact_matches": is_valid * F.col("exact"),
    }
    return (
        model_label_counts(models)
        .join(counts_by_width, "model_id", "left")
        .groupBy("model_id")
        .agg(
            *[F.zeroifnull(F.sum(count)).alias(name) for name, count in totals.items()]
        )
        .withColumn("accuracy", F.try_divide("exact_matches", "reviews"))
    )


def named_predictions(reviews: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per review and predicted flag with its label name, dropping unnamed flags."""
    flags = (
        drop_duplicates(reviews, "review_id")
        .select(
            "review_id",
            "model_id",
            F.posexplode("predicted_flags").alias("label", "flag"),
        )
        .withColumn("label", F.col("label") + 1)
    )
    names = model_labels(models).withColumn(
        "display_name", display_name(F.col("category_name"))
    )
    return lookup_join(flags, names, ["model_id", "label"]).select(
        "review_id",
        F.col("label").cast("long").alias("label_no"),
        "category_name",
        "display_name",
        is_on(F.col("flag")).alias("is_on"),
    )


def compare_models(reviews: DataFrame, models: DataFrame) -> DataFrame:
    """Compare the correctness of each pair of models on their shared samples and labels.

    Only one review is kept per sample and model, so each sample's array is bounded by the number
    of models. Samples with identical results are aggregated before models are paired.
    """
    review_errors = (
        valid_reviews(reviews, models)
        .where(F.col("sample_id").isNotNull())
        .select(
            "sample_id", "model_id", "review_id", _mismatched_indices().alias("wrong")
        )
    )
    pairs = (
        last_per_key(review_errors, ["sample_id", "model_id"], "review_id")
        .groupBy("sample_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_id", "wrong"))).alias(
                "verdicts"
            )
        )
        .groupBy("verdicts")
        .agg(F.count("*").alias("samples"))
        .select("*", F.posexplode("verdicts").alias("index", "a"))
        .select("samples", "a.*", F.inline(after(F.col("verdicts"), F.col("index"))))
        .toDF("samples", "model_a", "wrong_a", "model_b", "wrong_b")
    )
    for side in "ab":
        names = models.select("model_id", "category_names").toDF(
            f"model_{side}", f"names_{side}"
        )
        pairs = lookup_join(pairs, names, [f"model_{side}"])

    def is_correct(side: str) -> Column:
        misclassified = F.transform(
            f"wrong_{side}", lambda pos: F.element_at(f"names_{side}", pos)
        )
        return F.size(F.array_intersect(misclassified, "shared")) == 0

    a_correct = F.col("a_right")
    b_correct = F.col("b_right")
    cases = {
        "samples": F.lit(True),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "neither_right": ~a_correct & ~b_correct,
    }
    sums = [
        F.sum(case.cast("int") * F.col("samples")).alias(name)
        for name, case in cases.items()
    ]
    return (
        pairs.withColumn(
            "shared", F.array_compact(F.array_intersect("names_a", "names_b"))
        )
        .withColumns({"a_right": is_correct("a"), "b_right": is_correct("b")})
        .groupBy(
            "model_a", "model_b", F.size("shared").cast("long").alias("shared_labels")
        )
        .agg(*sums)
    )


def labelled_scores(reviews: DataFrame, models: DataFrame) -> DataFrame:
    """Return each ``score`` in [0, 1] and its ground truth ``is_on`` per valid review and label."""
    exploded_scores = F.posexplode("scores").alias("index", "score")
    ground_truth = is_on(F.get("true_flags", F.col("index"))).alias("is_on")
    return (
        valid_reviews(reviews, models, judged="scores")
        .select("model_id", "true_flags", exploded_scores)
        .where(F.col("score").between(0, 1))
        .select("model_id", (F.col("index") + 1).alias("label"), "score", ground_truth)
    )


def calibration(
    scores: DataFrame, group_cols: list[str], n_bins: int = SCORE_BANDS
) -> DataFrame:
    """Compute the fraction of positives per group and score bin of :func:`labelled_scores`.

    Scores can be read as probabilities where ``true_share`` is close to ``mean_score``.
    """
    score_bin = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).alias(
        "score_band"
    )
    return scores.groupBy(*group_cols, score_bin).agg(
        F.count("*").alias("reviews"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("is_on").cast("int")).alias("true_share"),
    )


def best_thresholds(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Find the highest threshold that maximizes F1 for each group of :func:`labelled_scores`."""
    class_counts = [
        F.count_if("is_on").alias("on"),
        F.count_if(~F.col("is_on")).alias("off"),
    ]
    counts = materialize(scores.groupBy(*group_cols, "score").agg(*class_counts))
    n_pos, n_neg = F.col("on"), F.col("off")
    above_default = (F.col("score") > 0.5).cast("int")
    totals = counts.groupBy(*group_cols).agg(
        F.sum(n_pos).alias("support"),
        f1_score(
            F.sum(n_pos * above_default),
            F.sum(n_neg * above_default),
            F.sum(n_pos * (1 - above_default)),
        ).alias("default_f1"),
    )
    thresholds = running_totals(
        counts, group_cols, [F.desc("score")], {"tp": n_pos, "fp": n_neg}
    )
    f1 = f1_score(F.col("tp"), F.col("fp"), F.col("support") - F.col("tp"))
    best = F.max(F.struct(f1.alias("best_f1"), F.col("score").alias("threshold")))
    return (
        lookup_join(thresholds, totals, group_cols)
        .groupBy(*group_cols, "default_f1")
        .agg(best.alias("best"))
        .select(*group_cols, "best.threshold", "best.best_f1", "default_f1")
    )
