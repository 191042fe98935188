"""Compute daily model quality metrics from the stream of model reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.operators.evaluation import overall_metrics
from tocsin.operators.reviews import as_outcomes, distinct_reviews, model_label_counts
from tocsin.sources.inputs import read_input_stream
from tocsin.sources.scratch import materialize
from tocsin.sources.store import Store
from tocsin.streaming.sink import AVAILABLE_NOW, TriggerConfig, write_to_store

DAILY_QUALITY = "daily_quality"


def daily_quality(
    source: str,
    models: DataFrame,
    output: Store,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain subset accuracy and micro F1 per model and day.

    A late-arriving review updates the row for its review date.
    """
    key = ["model_id", "reviewed_on"]
    review_date = F.col("reviewed_at").cast("date").alias("reviewed_on")
    reviews = read_input_stream(
        output.spark, source, "model_reviews", pace.files_per_batch
    ).select("review_id", "model_id", review_date, "true_flags", "predicted_flags")
    # Grouping by flag count leaves only a few aggregate rows to validate against the models.
    metrics = overall_metrics(as_outcomes(distinct_reviews(reviews)), [*key, "n_flags"])

    def build_changes(_: Store, batch_df: DataFrame) -> dict:
        # Materialize first: a join may skip its input when the other side is empty, but a stateful
        # batch must always be evaluated.
        daily_metrics = (
            materialize(batch_df)
            .join(model_label_counts(models), ["model_id", "n_flags"], "left_semi")
            .withColumnsRenamed({"judged": "reviews", "subset_accuracy": "accuracy"})
            .select(*key, "reviews", "accuracy", "micro_f1")
        )
        return {"upsert": {DAILY_QUALITY: (daily_metrics, key)}}

    return write_to_store(metrics, output, checkpoint, build_changes, pace)
