"""Plans for the labels of stored messages: dictionary, training matrix, splits and distributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.labels import display_name, join_names
from tocsin.jobs import tables
from tocsin.jobs.dashboard import refresh_charts
from tocsin.operators import distributions, labels, sampling
from tocsin.operators.cleaning import get_first_records
from tocsin.operators.ranking import number_rows
from tocsin.plans.data_folder import DataFolder, scratch_store
from tocsin.sources.scratch import materialize


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.messages, data.categories


def _load_tables_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    messages, categories = _tables(spark, data_dir)
    categories = materialize(categories)
    dictionary = labels.label_dictionary(labels.distinct_labels(messages, categories))
    return messages, categories, dictionary


def _join_with_commas(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")


def _load_example_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return labels.training_examples(data.measured_messages, data.categories).select(
        "id", "labels"
    )


def join_messages_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored label to its message text."""
    return labels.join_labels(*_tables(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label names that are positive for at least one stored message."""
    return labels.distinct_labels(*_tables(spark, data_dir))


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the labels in use, store them with their display names and return the table."""
    dictionary = labels.label_dictionary(distinct_labels(spark, data_dir))
    store = scratch_store(spark).commit(replace={tables.DICTIONARY: dictionary})
    return store.table(tables.DICTIONARY)


def label_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name of each stored label, including those with no matching message."""
    label_names = (
        DataFolder(spark, data_dir).categories.select("category_name").distinct()
    )
    return label_names.withColumn("display_name", display_name(F.col("category_name")))


def attach_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``indicators`` to each message-label pair, one-hot encoded over the label dictionary."""
    messages, categories, dictionary = _load_tables_and_dictionary(spark, data_dir)
    encoded = labels.one_hot(labels.join_labels(messages, categories), dictionary)
    return encoded.withColumn("indicators", _join_with_commas(F.col("indicators")))


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot ``indicators`` for each message-label pair, without the message text."""
    return attach_indicators(spark, data_dir).drop("message")


def multi_hot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled message with its occurrence count for every label in the dictionary."""
    matrix = labels.multi_hot(*_load_tables_and_dictionary(spark, data_dir))
    return matrix.withColumn("label_counts", _join_with_commas(F.col("label_counts")))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, input text and target labels of each training example."""
    examples = labels.training_examples(*_tables(spark, data_dir))
    return examples.select(
        "id", "message", join_names(F.col("labels")).alias("label_names")
    )


def order_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training examples from 1 in ascending id order, for positional access."""
    return number_rows(project_columns(spark, data_dir), ["id"], "row_no", start=1)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the examples that belong to the 20% held-out test set."""
    return sampling.with_test_flag(
        _load_example_labels(spark, data_dir).select("id")
    ).select("id", "is_test")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to one of five equal-sized folds."""
    shuffled = sampling.shuffle(_load_example_labels(spark, data_dir).select("id"))
    return shuffled.select("id", sampling.assign_fold().alias("fold"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages with non-null text in each genre."""
    return distributions.genre_counts(DataFolder(spark, data_dir).measured_messages)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by message count."""
    return distributions.top_categories(*_tables(spark, data_dir))


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export, run the dashboard job and return the data for both bar charts."""
    return refresh_charts(DataFolder(spark, data_dir).stored()).table(tables.CHARTS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label's entries by flag value, and its positive entries with a matching message."""
    data = DataFolder(spark, data_dir)
    return distributions.flag_counts(
        data.messages, get_first_records(data.read("raw_categories"))
    )


def genre_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each label within each genre."""
    return distributions.genre_label_shares(
        labels.labelled_messages(*_tables(spark, data_dir))
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for label pairs."""
    return distributions.label_cooccurrence(
        labels.labelled_messages(*_tables(spark, data_dir))
    )


def label_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of examples with each distinct label set."""
    return distributions.label_set_shares(_load_example_labels(spark, data_dir))


def stale_dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the current dictionary would map an earlier model's flags to the wrong labels."""
    models = DataFolder(spark, data_dir).read("past_models")
    dictionary = labels.label_dictionary(distinct_labels(spark, data_dir))
    return labels.dictionary_drift(models, dictionary)
