"""Score submitted texts and unlabelled messages with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.labels import join_names
from tocsin.jobs import tables
from tocsin.ml.classifier import Classifier
from tocsin.operators.dedup import drop_duplicates
from tocsin.operators.labels import label_lists
from tocsin.operators.ranking import top_per_group
from tocsin.sources.scratch import materialize, scratch_scope
from tocsin.sources.store import Store

QUEUE_LENGTH = 100


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns``, deduplicated by id; duplicates are assumed identical."""
    return drop_duplicates(requests.select("request_id", *columns), "request_id")


def predict_request_flags(classifier: Classifier, requests: DataFrame) -> DataFrame:
    """Return a prediction flag, with the label's names, for each distinct request and model label."""
    scored = classifier.score(
        deduplicate_requests(requests, "query_text"), "query_text"
    )
    flags = classifier.by_label(scored)
    return flags.select("request_id", "category_name", "display_name", "predicted")


def classify(model_path: str, requests: DataFrame, output: Store) -> Store:
    """Score ``requests`` with the model saved at ``model_path`` and overwrite the predictions."""
    classifier = Classifier.load(output.spark, model_path)
    with scratch_scope(output.spark):
        return output.commit(
            replace={tables.PREDICTIONS: predict_request_flags(classifier, requests)}
        )


def explanations(model_path: str, requests: DataFrame) -> DataFrame:
    """Return per-term contributions for each label that the saved model predicts for a request."""
    classifier = Classifier.load(requests.sparkSession, model_path)
    return classifier.explain(
        deduplicate_requests(requests, "query_text"), "query_text"
    )


def triage_queues(
    model_path: str, requests: DataFrame, queue_length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top-scoring requests per label, breaking ties by earliest ``received_at``."""
    classifier = Classifier.load(requests.sparkSession, model_path)
    texts = deduplicate_requests(requests, "received_at", "query_text")
    scores = classifier.by_label(classifier.score(texts, "query_text"))
    order_by = [F.desc("score"), "received_at", "request_id"]
    queues = top_per_group(
        scores, ["category_name"], order_by, queue_length, "queue_no"
    )
    return queues.select(
        "category_name", "queue_no", "request_id", "received_at", "score"
    )


def backfill_labels(store: Store, model_path: str) -> Store:
    """Backfill labels for all stored messages, using annotations if present, else predictions.

    Only new or changed rows are upserted, so a rerun writes no rows. A full reload drops the
    table, so it never retains deleted messages.
    """
    with scratch_scope(store.spark):
        updates = _changed_labels(store, Classifier.load(store.spark, model_path))
        return store.commit(upsert={tables.MESSAGE_LABELS: (updates, ["id"])})


def _changed_labels(store: Store, classifier: Classifier) -> DataFrame:
    messages = store.table(tables.MESSAGES).where(F.col("id").isNotNull())
    ids = messages.select("id")
    annotated_ids = store.table(tables.CATEGORY_IDS)

    def format_labels(df: DataFrame, origin: str, labels_column: str) -> DataFrame:
        label_names = F.coalesce(join_names(F.col(labels_column)), F.lit(""))
        return df.select(
            "id", F.lit(origin).alias("origin"), label_names.alias("label_names")
        )

    stored_labels = label_lists(store.table(tables.CATEGORIES))
    annotated = ids.join(annotated_ids, "id", "left_semi").join(
        stored_labels, "id", "left"
    )
    unannotated = messages.join(
        materialize(ids.join(annotated_ids, "id", "left_anti")), "id", "left_semi"
    )
    predicted = classifier.predict(unannotated.select("id", "message"), "message")
    rows = format_labels(annotated, "annotator", "labels").union(
        format_labels(predicted, "model", "predicted")
    )
    if tables.MESSAGE_LABELS in store:
        rows = rows.join(store.table(tables.MESSAGE_LABELS), rows.columns, "left_anti")
    return rows
