"""Tests that intermediate tables are cleaned up after use without affecting other data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from offerloom.session import materialize, temporary_steps, written_to
from offerloom.streaming.job import StreamJob


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cleanup_is_scoped_to_current_context_and_thread(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    with temporary_steps(spark), ThreadPoolExecutor() as pool:
        outer_df = materialize(existing_df)
        with temporary_steps(spark):
            inner_folder = get_input_folder(materialize(outer_df))
        assert not inner_folder.exists()
        other_thread_df = pool.submit(materialize, existing_df).result()
        result_df = written_to(outer_df, f"{tmp_path}/result")
    assert not get_input_folder(outer_df).exists()
    assert existing_df.count() == other_thread_df.count() == result_df.count() == 3


def test_intermediate_tables_are_removed_on_failure(spark):
    with pytest.raises(RuntimeError), temporary_steps(spark):
        folder = get_input_folder(materialize(spark.range(3)))
        raise RuntimeError
    assert not folder.exists()


def test_intermediate_tables_are_removed_after_each_micro_batch(spark, tmp_path):
    folders = []

    class MaterializingJob(StreamJob):
        def prepare(self, source):
            return source

        def handle(self, batch):
            folders.append(get_input_folder(materialize(batch.rows)))

    spark.range(4, numPartitions=2).write.parquet(f"{tmp_path}/input")
    source = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/input")
    )
    MaterializingJob(spark, f"{tmp_path}/checkpoint").run(source)
    assert len(folders) == 2 and not any(folder.exists() for folder in folders)
