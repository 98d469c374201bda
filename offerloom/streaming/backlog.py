"""Process a backlog in bounded batches to avoid overloading the downstream store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from offerloom.operators.joins import lookup_join
from offerloom.operators.ordered import sort_within_groups, running_total
from offerloom.schemas import RECORD_KEY
from offerloom.session import materialize
from offerloom.sources.files import HadoopFileSystem
from offerloom.sources.topic import FolderTopic, KafkaTopic, Topic
from offerloom.streaming.job import StreamJob

MAX_ROWS_PER_PARTITION = (
    150  # per batch: 5 records per second over a 30-second trigger interval
)
_NUM_OFFSET_RANGES = (
    64  # maximum ranges in the offset filter; additional partitions share a range
)


def drain_backlog(
    job: StreamJob, topic: Topic, rows_per_batch: int | None = None
) -> None:
    """Run ``job`` over the pending records in offset order, in batches of at most ``rows_per_batch`` rows.

    The default limit is ``MAX_ROWS_PER_PARTITION`` times the partition count. The Kafka source enforces it natively.
    The file source has no row limit, so a file-backed topic is staged one batch at a time in an inbox
    under the job's checkpoint. The inbox also tracks delivered records, even if the limit changes between runs.
    """
    if rows_per_batch is None:
        rows_per_batch = MAX_ROWS_PER_PARTITION * max(
            topic.read().select("msg_partition").distinct().count(), 1
        )
    if rows_per_batch < 1:
        raise ValueError("a batch must be allowed at least one row")
    if isinstance(topic, KafkaTopic):
        job.run(replace(topic, rows_per_batch=rows_per_batch).read_stream())
        return

    fs = HadoopFileSystem(job.spark, job.checkpoint)
    inbox = FolderTopic(job.spark, f"{job.checkpoint}/inbox")
    records = topic.read()
    count_deltas = records.select(*RECORD_KEY, lit(1).alias("copies"))
    if fs.exists(inbox.path):
        # Records staged but left unread by a crash must be processed as a separate batch.
        job.run(inbox.read_stream())
        count_deltas = count_deltas.unionByName(
            inbox.read().select(*RECORD_KEY, lit(-1).alias("copies"))
        )
    for batch_df in _split_into_batches(records, count_deltas, rows_per_batch):
        batch_name = uuid.uuid4().hex
        batch_df.write.parquet(f"{inbox.path}-unfinished/{batch_name}")
        fs.rename(f"{inbox.path}-unfinished/{batch_name}", f"{inbox.path}/{batch_name}")
        job.run(inbox.read_stream())


def _split_into_batches(
    records: DataFrame, count_deltas: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    """Yield pending rows, ``batch_size`` at a time. Partitions are interleaved, and duplicates may span batches.

    Only the keys are sorted. Each batch then reads only its own offset ranges from the log.
    """
    offset = col("msg_offset")
    copies = col("copies")
    end_pos = col("last_turn")
    pending = materialize(
        count_deltas.groupBy(*RECORD_KEY)
        .agg(F.sum(copies).alias("copies"))
        .where(copies > 0)
    )
    with_start = lookup_join(
        pending,
        pending.groupBy("msg_partition").agg(F.min(offset).alias("start")),
        ["msg_partition"],
    )
    ordered = sort_within_groups(
        with_start, [], [offset - col("start"), "msg_partition"]
    )
    queue = materialize(
        ordered.scan(last_turn=running_total(copies)).rows.withColumn(
            "ahead", end_pos - copies
        )
    )

    for cursor in range(0, pending.agg(F.sum(copies)).first()[0] or 0, batch_size):
        batch_copies = (
            least(end_pos, lit(cursor + batch_size)) - greatest("ahead", lit(cursor))
        ).alias("due")
        keys = materialize(
            queue.where(
                (end_pos > cursor) & (col("ahead") < cursor + batch_size)
            ).select(*RECORD_KEY, batch_copies)
        )
        offset_ranges = (
            keys.groupBy(col("msg_partition") % _NUM_OFFSET_RANGES)
            .agg(F.min(offset), F.max(offset))
            .collect()
        )
        offset_filter = " OR ".join(
            f"msg_offset >= {first} AND msg_offset <= {last}"
            for _, first, last in offset_ranges
        )
        batch_df = lookup_join(
            records.where(offset_filter), keys, RECORD_KEY
        ).distinct()
        yield batch_df.withColumn("due", explode(sequence(lit(1), "due"))).select(
            *records.columns
        )
