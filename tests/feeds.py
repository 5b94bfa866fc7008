"""Helpers for running a streaming job over multiple batches with injected failures."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sitepulse.sources import filesystem
from sitepulse.sources.tables import stream_table
from sitepulse.streaming.job import StreamJob


def split_into_batches(
    data_dir: str, table_name: str, order_by: str | None, n_batches: int = 3
) -> list[pa.Table]:
    """Split a table into batches by per-site dense rank of ``order_by``, or randomly if it is None."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    if order_by:
        percentiles = (
            table.to_pandas()
            .groupby("site_id")[order_by]
            .rank(method="dense", pct=True)
        )
    else:
        percentiles = 1 - np.random.default_rng(0).random(table.num_rows)
    batch_numbers = np.ceil(np.asarray(percentiles) * n_batches)
    return [
        table.filter(batch_numbers == batch_no) for batch_no in range(1, n_batches + 1)
    ]


def append_to_feed(job: StreamJob, table_name: str, batch: pa.Table):
    """Append a batch to the feed directory next to the job's store and return the feed as a stream."""
    feed_dir = Path(job.store.root).with_name("feed") / f"{table_name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(batch, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")
    return stream_table(job.store.spark, str(feed_dir.parent), table_name)


def run_with_failures(job: StreamJob, table_name: str, batches: list[pa.Table]) -> None:
    """Restart the job for each batch. The second batch fails twice: just before its delivery is
    published, and again after publishing but before Spark commits the micro-batch.
    """
    publish = filesystem.publish

    def fail_before_publish(*_):
        raise OSError("made-up failure")

    def fail_after_publish(*args):
        publish(*args)
        raise OSError("made-up failure")

    for batch_index, batch in enumerate(batches):
        stream = append_to_feed(job, table_name, batch)
        for failing_publish in (
            (fail_before_publish, fail_after_publish) if batch_index == 1 else ()
        ):
            with patch.object(filesystem, "publish", failing_publish):
                with pytest.raises(StreamingQueryException, match="made-up failure"):
                    replace(job).catch_up(stream)
        replace(job).catch_up(stream)
