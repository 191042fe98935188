"""Names of the tables that the jobs maintain in a message store."""

MESSAGES = "messages"
CATEGORIES = "categories"
DICTIONARY = "categories_labels"

# All ids ever loaded, including those that produced no row, so that later duplicates are skipped.
MESSAGE_IDS = "message_ids"
CATEGORY_IDS = "category_ids"

# Ingestion counts for the last load or merge, and the files processed by the streaming load.
LOAD_TOTALS = "load_totals"
STREAMED_FILES = "streamed_files"

REJECTED_RECORDS = "rejected_records"
BROKEN_ENTRIES = "broken_entries"

# The active correction for each corrected id, and the original labels that corrections replaced.
APPLIED_CORRECTIONS = "applied_corrections"
OVERRULED_LABELS = "overruled_labels"
IGNORED_CORRECTIONS = "ignored_corrections"
BROKEN_CORRECTIONS = "broken_correction_entries"

VOCABULARY = "vocabulary"
COUNTED_IDS = "vocabulary_ids"

FOLD_ACCURACY = "fold_accuracy"
OUT_OF_FOLD = "out_of_fold"
DELIVERY_REPORT = "delivery_report"

CHARTS = "overview_charts"
MESSAGE_LABELS = "message_labels"
PREDICTIONS = "predictions"
EXPLANATIONS = "explanations"
TRIAGE_QUEUES = "triage_queues"
