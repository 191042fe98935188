"""Joining stored messages to their labels and encoding the labels for training.

Each stored id has one message and the labels of one record, regardless of duplicate deliveries, so
the joins and aggregations by id are not skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.arrays import nested_literal
from tocsin.functions.labels import display_name
from tocsin.operators.joins import lookup_join
from tocsin.operators.ranking import number_rows

# A model has one output per label, and a very high label count suggests malformed label strings.
# Use this session setting to raise the limit, which does not apply to tables or matrices.
MODEL_LABELS_SETTING = "spark.tocsin.maxModelLabels"
MODEL_LABELS = 10_000


def join_labels(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Join messages to their labels, returning one row per matched label."""
    return messages.select("id", "message").join(categories, "id")


def matched_labels(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the label rows that have a matching message, without reading the message text."""
    return categories.join(messages.select("id"), "id", "left_semi")


def label_lists(categories: DataFrame) -> DataFrame:
    """Aggregate each id's distinct label names into ``labels``, sorted in code-point order."""
    names = F.sort_array(F.collect_set("category_name"))
    return categories.groupBy("id").agg(names.alias("labels"))


def labelled_messages(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner-join messages to their ``labels``, aggregated first so each text is joined once."""
    return messages.join(label_lists(categories), "id")


def training_examples(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the labelled messages with non-null text."""
    return labelled_messages(messages.where(F.col("message").isNotNull()), categories)


def distinct_labels(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the distinct label names assigned to at least one stored message."""
    return matched_labels(messages, categories).select("category_name").distinct()


def label_dictionary(names: DataFrame) -> DataFrame:
    """Assign 1-based ids to distinct label names in code-point order and add display names."""
    numbered = number_rows(names, ["category_name"], "id", start=1)
    return numbered.withColumn("display_name", display_name(F.col("category_name")))


def collect_label_names(names: DataFrame) -> list[str]:
    """Collect a model's distinct label names in dictionary order, enforcing the label limit."""
    max_labels = int(
        names.sparkSession.conf.get(MODEL_LABELS_SETTING, str(MODEL_LABELS))
    )
    rows = names.select("category_name").limit(max_labels + 1).collect()
    if len(rows) > max_labels:
        raise ValueError(
            f"over {max_labels} labels; check them or raise {MODEL_LABELS_SETTING}"
        )
    return sorted(row.category_name for row in rows)


def names_literal(names: Sequence[str]) -> Column:
    """Return the names as an array literal."""
    return nested_literal(list(names), "array<string>")


def label_indices(labels: Column, names: Sequence[str]) -> Column:
    """Map an array of labels to their 0-based indices in ``names``."""
    indices = F.transform(
        labels, lambda name: F.array_position(names_literal(names), name) - 1
    )
    return indices.cast("array<int>")


def one_hot(labelled: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One-hot encode ``category_name`` as an ``indicators`` array using a materialized dictionary.

    Label names are data and could collide with any column name, so they never become columns.
    """
    position, zero = F.col("_place"), F.lit(0)
    trailing_zeros = F.array_repeat(zero, dictionary.count() - position)
    indicators = F.concat(
        F.array_repeat(zero, position - 1), F.array(F.lit(1)), trailing_zeros
    )
    indexed = _with_label_index(labelled, dictionary)
    return indexed.select(*labelled.columns, indicators.alias("indicators"))


def multi_hot(
    messages: DataFrame, categories: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Encode each labelled message as a ``label_counts`` array using a materialized dictionary."""
    positions = F.collect_list("_place").alias("stored")
    positions_by_id = (
        _with_label_index(categories, dictionary).groupBy("id").agg(positions)
    )
    counts = F.transform(
        F.array_repeat(F.lit(0), dictionary.count()),
        lambda _, index: F.size("stored") - F.size(F.array_remove("stored", index + 1)),
    )
    return messages.join(positions_by_id, "id").select(
        "id", "message", counts.alias("label_counts")
    )


def _with_label_index(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    positions = dictionary.select(
        "category_name", F.col("id").cast("int").alias("_place")
    )
    return lookup_join(df, positions, ["category_name"])


def dictionary_drift(models: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compare each model's ``category_names`` with the current stored dictionary by position."""
    max_length = F.greatest(F.size("category_names"), F.lit(dictionary.count())).cast(
        "long"
    )
    positions = F.explode(F.when(max_length > 0, F.sequence(F.lit(1), max_length)))
    old_name = F.col("model_name")
    new_name = F.col("dictionary_name")
    current = dictionary.select("category_name", "id")
    return (
        models.withColumn("label_no", positions)
        .withColumn(
            "model_name",
            F.try_element_at("category_names", F.col("label_no").cast("int")),
        )
        .join(current.toDF("dictionary_name", "label_no"), "label_no", "left")
        .join(current.toDF("model_name", "moved_to"), "model_name", "left")
        .withColumn("agrees", F.coalesce(old_name == new_name, F.lit(False)))
        .select("model_id", "label_no", old_name, new_name, "agrees", "moved_to")
    )
