"""Jobs for running and maintaining a deployment. All input and output locations are passed explicitly."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from offerloom.learning.clicks import ModelRegistry
from offerloom.learning.retraining import (
    Retrainer,
    build_feedback_examples,
    get_weekly_cutoffs,
)
from offerloom.operators.messages import backlog_by_partition, read_messages
from offerloom.plans.common import (
    parse_iso_datetime,
    load_scoring_inputs,
    load_snapshot,
)
from offerloom.schemas import TABLE_SCHEMAS
from offerloom.session import materialize
from offerloom.sources.cassandra import CassandraWriter
from offerloom.sources.inputs import read_table, stream_parquet
from offerloom.sources.pages import load_page_folder
from offerloom.sources.store import DealStore
from offerloom.sources.tables import Table
from offerloom.sources.topic import open_topic
from offerloom.streaming.backlog import drain_backlog
from offerloom.streaming.ingest import STOP, DealIngest
from offerloom.streaming.job import DEFAULT_TRIGGER
from offerloom.streaming.pages import PageExtraction
from offerloom.streaming.scoring import DealConsumer

logger = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    topic: str,
    store: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    on_failure: str = STOP,
    cassandra_keyspace: str | None = None,
) -> None:
    """Upsert messages from a broker or folder into a store, creating the store if it does not exist.

    With ``on_failure`` set to ``quarantine``, a batch that fails to write is quarantined and
    retried on the next start. With ``cassandra_keyspace``, deals are written to that keyspace's
    ``deals`` table, also created if missing, and the store keeps only rejects and quarantined batches.
    """
    write_fn = (
        CassandraWriter(spark, cassandra_keyspace).create().upsert_deals
        if cassandra_keyspace
        else None
    )
    job = DealIngest(
        spark,
        DealStore(spark, store),
        checkpoint,
        write=write_fn,
        on_failure=on_failure,
    )
    job.retry_quarantine()
    job.run(open_topic(spark, topic).read_stream(), trigger)


def consume(
    spark: SparkSession,
    tables: str,
    topic: str,
    store: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    cassandra_keyspace: str | None = None,
) -> None:
    """Ingest messages and recommend qualifying deals to their users, writing both store tables in one stream.

    User affinities are computed from the browsing events in ``tables``. With ``cassandra_keyspace``,
    both tables are written to that keyspace.
    """
    writer = CassandraWriter(spark, cassandra_keyspace) if cassandra_keyspace else None
    job = DealConsumer(
        spark,
        DealStore(spark, store),
        checkpoint,
        *load_scoring_inputs(spark, tables),
        writer=writer,
    )
    job.run(open_topic(spark, topic).read_stream(), trigger)


def catch_up(
    spark: SparkSession,
    topic: str,
    store: str,
    checkpoint: str,
    *,
    rows_per_batch: int | None = None,
) -> None:
    """Drain a topic's backlog into a store in bounded batches (150 rows per partition by default), then stop."""
    drain_backlog(
        DealIngest(spark, DealStore(spark, store), checkpoint),
        open_topic(spark, topic),
        rows_per_batch,
    )


def ingest_backlog(spark: SparkSession, topic: str, store: str) -> DataFrame:
    """Report a store's ingestion lag per partition: the number of pending messages and the time of the oldest."""
    return backlog_by_partition(
        read_messages(open_topic(spark, topic).read()),
        DealStore(spark, store).deals.read(),
    )


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Compact both store tables, log the obsolete folders, and return a summary of the store."""
    deal_store = DealStore(spark, store).create()
    for table in (deal_store.deals, deal_store.recommendations):
        table.compact()
        for folder in table.log.obsolete_folders():
            logger.info("no longer read: %s", folder)
    return deal_store.describe()


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the small files of an append-only table, such as ``offers`` or ``rejects``.

    Safe to run while the table's stream is active. Obsolete folders are logged.
    """
    target_table = Table(spark, table)
    versions = target_table.live_versions()
    if len(versions) > 1:
        target_table.rewrite(target_table.read_versions(versions), through=versions[-1])
    for folder in target_table.obsolete_folders():
        logger.info("no longer read: %s", folder)


def retrain(
    spark: SparkSession,
    tables: str,
    models: str,
    *,
    weeks: int = 1,
    clock: str | None = None,
) -> DataFrame:
    """Train a challenger click model on the latest feedback, evaluate it against the champion, and return all trials.

    ``models`` is the path of the ``models`` folder in the output of ``stream_model_scoring``. That stream
    may be running; it loads a promoted model on its next batch. The last trial uses all feedback
    available as of ``clock``, or all feedback if ``clock`` is omitted.
    """
    events = read_table(spark, tables, "deal_events")
    deals = load_snapshot(spark, tables)
    feedback = materialize(
        build_feedback_examples(
            read_table(spark, tables, "recommended_deals"), events, deals
        )
    )
    retrainer = Retrainer(ModelRegistry(spark, models))
    for cutoff in get_weekly_cutoffs(
        feedback, weeks, parse_iso_datetime(clock) if clock else None
    ):
        retrainer.run_trial(feedback, events, deals, cutoff)
    return retrainer.trials.read()


def load_pages(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a folder of saved HTML files into a table with one whole page per row."""
    return load_page_folder(spark, folder, table)


def watch_pages(
    spark: SparkSession,
    pages: str,
    profiles: str,
    output: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
) -> None:
    """Stream Parquet page files from a folder and append the extracted offers to ``offers``."""
    job = PageExtraction(spark, output, spark.read.parquet(profiles))
    job.run(stream_parquet(spark, pages, TABLE_SCHEMAS["listing_pages"]), trigger)
