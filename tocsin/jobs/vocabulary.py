"""Keep a saved vocabulary in sync with the stored messages."""

from pyspark.sql import DataFrame

from tocsin.jobs.tables import COUNTED_IDS, VOCABULARY
from tocsin.operators.analyzer import Analyzer
from tocsin.operators.tfidf import doc_freqs, extend_vocabulary, index_vocabulary
from tocsin.sources.scratch import materialize, scratch_scope
from tocsin.sources.store import Store

_DOCUMENTS = "vocabulary_documents"


def message_corpus(
    messages: DataFrame, analyzer: Analyzer, *extra_columns: str
) -> DataFrame:
    """Return ``id``, ``terms`` and ``extra_columns`` for messages with a non-null id and text."""
    texts = messages.dropna(subset=["id", "message"]).select(
        "id", *extra_columns, "message"
    )
    return analyzer.analyze(texts, "message")


def build_vocabulary(store: Store, messages: DataFrame, analyzer: Analyzer) -> Store:
    """Fit the vocabulary and IDF weights on ``messages``, overwriting any saved version."""
    with scratch_scope(store.spark):
        corpus = materialize(message_corpus(messages, analyzer))
        doc_count = corpus.count()
        vocabulary = index_vocabulary(doc_freqs(corpus), doc_count)
        return store.commit(
            replace={
                VOCABULARY: vocabulary.select("term", "term_index", "doc_freq", "idf"),
                COUNTED_IDS: corpus.select("id"),
            },
            notes={_DOCUMENTS: doc_count},
        )


def update_vocabulary(store: Store, messages: DataFrame, analyzer: Analyzer) -> Store:
    """Incrementally update the saved vocabulary, analyzing only the ``messages`` not yet counted.

    The result matches a full refit, provided ``analyzer`` is the one the vocabulary was built with.
    A full reload drops the vocabulary, so the next update rebuilds it.
    """
    if VOCABULARY not in store:
        return build_vocabulary(store, messages, analyzer)
    with scratch_scope(store.spark):
        new_ids = messages.select("id").join(
            store.table(COUNTED_IDS), "id", "left_anti"
        )
        new_messages = messages.join(materialize(new_ids), "id", "left_semi")
        new_docs = materialize(message_corpus(new_messages, analyzer))
        doc_count = store.notes[_DOCUMENTS] + new_docs.count()
        return store.commit(
            replace={
                VOCABULARY: extend_vocabulary(
                    store.table(VOCABULARY), new_docs, doc_count
                )
            },
            append={COUNTED_IDS: new_docs.select("id")},
            notes={_DOCUMENTS: doc_count},
        )
