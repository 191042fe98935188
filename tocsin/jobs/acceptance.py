"""Evaluate a saved model on labelled messages that arrived after it was trained."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.jobs import tables
from tocsin.jobs.etl import build_delivery_rows, read_delivery
from tocsin.ml.classifier import Classifier
from tocsin.operators.evaluation import label_report, overall_metrics
from tocsin.operators.joins import drop_existing_keys
from tocsin.operators.labels import training_examples
from tocsin.sources.scratch import (
    freed_shuffles,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)
from tocsin.sources.store import Store


def evaluate_delivery(
    model_path: str,
    store: Store,
    messages_path: str,
    categories_path: str,
    output: Store,
) -> Store:
    """Write per-label model metrics for the examples in a delivery whose ids are new to the store.

    Labels unknown to the model are included in the report as never predicted. No training is done,
    and the model and the stored messages and labels are not modified.
    """
    spark = store.spark

    def read_examples() -> DataFrame:
        delivery_tables = build_delivery_rows(
            read_delivery(spark, messages_path, categories_path)
        )
        messages = delivery_tables[tables.MESSAGES].select("id", "message")
        return training_examples(messages, delivery_tables[tables.CATEGORIES])

    with scratch_scope(spark), freed_shuffles(spark):
        classifier = Classifier.load(spark, model_path)
        examples = materialize_with_cleanup(spark, read_examples)
        new_examples = drop_existing_keys(
            examples, store.table(tables.MESSAGE_IDS), ["id"]
        )
        texts = new_examples.select(F.col("labels").alias("truth"), "message")
        predictions = materialize(classifier.predict(texts, "message"))
        classifier.forest.release()

        labels = (
            classifier.dictionary()
            .select(
                F.col("category_name").alias("label"), F.lit(True).alias("in_model")
            )
            .union(predictions.select(F.explode("truth"), F.lit(False)))
            .groupBy("label")
            .agg(F.bool_or("in_model").alias("in_model"))
        )
        overall = overall_metrics(predictions).first()
        report = label_report(predictions, labels).select(
            F.col("label").alias("category_name"),
            "in_model",
            F.lit(overall.judged).cast("long").alias("test_examples"),
            *["support", "tp", "fp", "fn", "precision", "recall", "f1"],
            F.lit(overall.subset_accuracy).alias("subset_accuracy"),
        )
        return output.commit(replace={tables.DELIVERY_REPORT: report})
