"""Test that Python workers receive bounded text batches and release memory after each task."""

import os
import sys
from pathlib import Path

from pyspark.sql import functions as F

from tocsin.llm import language
from tocsin.llm.frames import SLICE_BYTES, map_texts


def test_language_model_fit_bounds_batch_size_in_new_session(spark, monkeypatch):
    count_features = language._count_features
    max_batch_bytes = 3 * SLICE_BYTES

    def check_batch_size(batch):
        if batch.nbytes > max_batch_bytes:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def count_features_checked(names, bits, table, batches):
        return count_features(names, bits, table, map(check_batch_size, batches))

    monkeypatch.setattr(language, "_count_features", count_features_checked)
    # 16 MB of text in a synthetic language, in a single partition so one task processes it all.
    ids_df = spark.newSession().range(200, numPartitions=1)
    docs = ids_df.selectExpr(
        "concat(id, repeat(' cab bad', 10000)) AS text", "'aa' AS lang"
    )
    assert language.fit_language_model(docs).languages == ["aa"]


def test_worker_releases_memory_after_task(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def init_task():
        blocks = [os.urandom(4_096) for _ in range(50_000)]
        # Retain a few blocks past the task, like a library cache, so the heap cannot simply shrink.
        sys.lasting_blocks = blocks[::-500]
        pid = os.getpid()
        return lambda texts: [[pid], [get_rss_bytes(pid)], [sum(map(len, blocks))]]

    docs = spark.range(1, numPartitions=1)
    schema = "pid long, resident long, held long"
    [task_stats] = map_texts(
        docs, F.col("id").cast("string"), init_task, schema
    ).collect()
    assert get_rss_bytes(task_stats.pid) < task_stats.resident - 0.75 * task_stats.held
