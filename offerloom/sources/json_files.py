"""Write JSON arrays to exact paths for web clients. Spark's built-in writers generate their own file names."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offerloom.session import shuffle_partitions
from offerloom.sources.files import HadoopFileSystem


def write_json_arrays(
    elements: DataFrame, folder: str, tasks: int | None = None
) -> None:
    """Write one JSON array of ``element`` values per ``file_path`` under ``folder``, ordered by ``place``.

    Tasks stream their output, so memory use stays low regardless of file size. Each file is written
    to a hidden temporary path and then renamed, so task retries never expose a partial file.
    """
    folder_uri = re.sub(
        "^s3a:", "s3:", HadoopFileSystem(elements.sparkSession, folder).uri(folder)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(folder_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_path"].to_pylist(), batch["element"].to_pylist())
        )
        for path, file_rows in groupby(rows, itemgetter(0)):
            parent = f"{root}/{path}".rpartition("/")[0]
            arrow_fs.create_dir(parent)
            with arrow_fs.open_output_stream(
                temp_path := f"{parent}/.{uuid.uuid4().hex}", buffer_size=2**16
            ) as file:
                for index, (_, element) in enumerate(file_rows):
                    file.write((b"," if index else b"[") + element)
                file.write(b"]")
            arrow_fs.move(temp_path, f"{root}/{path}")
        return iter(())

    partitioned = elements.repartition(
        tasks or shuffle_partitions(elements.sparkSession), "file_path"
    )
    ordered = partitioned.sortWithinPartitions("file_path", "place").select(
        "file_path", col("element").cast("binary")
    )
    ordered.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
