"""Plans that evaluate past models using the spot-check review log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.metrics import f1_score
from tocsin.operators import evaluation, reviews
from tocsin.operators.joins import lookup_join
from tocsin.sources.inputs import read_input
from tocsin.sources.scratch import materialize

_MODEL_KEY = ["model_id"]
_LABEL_KEY = ["model_id", "label"]
# Sentinel label added to every review, so reviews are counted in the same pass as the real labels.
_ANY_REVIEW = -1


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "model_reviews"), read_input(
        spark, data_dir, "past_models"
    )


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.as_outcomes(reviews.valid_reviews(*_read_inputs(spark, data_dir)))


def _read_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.model_labels(read_input(spark, data_dir, "past_models"))


def _select_label_metrics(rows: DataFrame, *metric_cols: str) -> DataFrame:
    label_no = F.col("label").cast("long").alias("label_no")
    return rows.select("model_id", label_no, "category_name", *metric_cols)


def name_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged prediction flag to its label name in the model that produced it."""
    return reviews.named_predictions(*_read_inputs(spark, data_dir))


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's subset accuracy: the fraction of valid reviews with all labels correct."""
    return reviews.subset_accuracy(*_read_inputs(spark, data_dir))


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, F1 and support per model and label."""
    outcomes = _read_outcomes(spark, data_dir).withColumn(
        "truth", F.array_append("truth", _ANY_REVIEW)
    )
    models = read_input(spark, data_dir, "past_models").select(_MODEL_KEY)
    labels = _read_model_labels(spark, data_dir).unionByName(
        models.withColumn("label", F.lit(_ANY_REVIEW)), allowMissingColumns=True
    )
    review_count = F.max("support").over(Window.partitionBy(_MODEL_KEY))
    report = (
        evaluation.label_report(outcomes, labels, _MODEL_KEY)
        .withColumn("tn", review_count - F.col("support") - F.col("fp"))
        .where(F.col("label") != _ANY_REVIEW)
    )
    return _select_label_metrics(
        report, "tp", "fp", "fn", "tn", "precision", "recall", "f1", "support"
    )


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the micro, macro, weighted and samples averages for each model."""
    outcomes = _read_outcomes(spark, data_dir)
    report = evaluation.label_report(
        outcomes, _read_model_labels(spark, data_dir), _MODEL_KEY
    )
    # A model without labels is missing from the report but still needs its four rows of zeros.
    all_models = read_input(spark, data_dir, "past_models").select(_MODEL_KEY)
    padded_report = report.unionByName(all_models, allowMissingColumns=True)
    return evaluation.report_averages(outcomes, padded_report, _MODEL_KEY)


def quality_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and micro F1 per model and genre, along with each model's overall F1."""
    metrics = materialize(
        evaluation.overall_metrics(
            _read_outcomes(spark, data_dir), [*_MODEL_KEY, "genre"]
        )
    )
    model_f1 = f1_score(F.sum("tp"), F.sum("fp"), F.sum("fn")).alias("model_f1")
    return (
        lookup_join(metrics, metrics.groupBy(_MODEL_KEY).agg(model_f1), _MODEL_KEY)
        .withColumnsRenamed({"judged": "reviews", "subset_accuracy": "accuracy"})
        .select("model_id", "genre", "reviews", "accuracy", "micro_f1", "model_f1")
    )


def label_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring false negative and false positive labels for each model."""
    labels = _read_model_labels(spark, data_dir)
    return (
        evaluation.label_confusions(_read_outcomes(spark, data_dir), _MODEL_KEY)
        .join(labels.toDF("model_id", "missed", "missed_name"), ["model_id", "missed"])
        .join(labels.toDF("model_id", "added", "added_name"), ["model_id", "added"])
        .select(
            "model_id",
            F.col("missed").cast("long").alias("missed_no"),
            F.col("added").cast("long").alias("added_no"),
            "missed_name",
            "added_name",
            F.col("judged").alias("reviews"),
            "share",
        )
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the correctness of each pair of models on their shared samples and labels."""
    return reviews.compare_models(*_read_inputs(spark, data_dir))


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 per model and label, and also report the F1 at 0.5."""
    thresholds = reviews.best_thresholds(
        reviews.labelled_scores(*_read_inputs(spark, data_dir)), _LABEL_KEY
    )
    named_thresholds = thresholds.join(_read_model_labels(spark, data_dir), _LABEL_KEY)
    return _select_label_metrics(named_thresholds, "threshold", "best_f1", "default_f1")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed positive rate per model, label and score bin of width 0.1."""
    bins = reviews.calibration(
        reviews.labelled_scores(*_read_inputs(spark, data_dir)), _LABEL_KEY
    )
    named_bins = bins.join(_read_model_labels(spark, data_dir), _LABEL_KEY)
    return _select_label_metrics(
        named_bins, "score_band", "reviews", "mean_score", "true_share"
    )


def f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's micro F1 with a 95% bootstrap confidence interval."""
    intervals = evaluation.f1_intervals(_read_outcomes(spark, data_dir), _MODEL_KEY)
    return intervals.withColumnRenamed("judged", "reviews")
