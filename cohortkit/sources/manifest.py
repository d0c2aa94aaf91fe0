"""Provenance manifest of a stored data set: every file with its size and MD5 digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_READ_BYTES = 8 << 20
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("md5", T.StringType()),
    ]
)


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def list_files(uri: str) -> list[tuple[str, int]]:
    """Every regular file below ``uri`` at any depth, as (path relative to ``uri``, size).

    Hidden files such as ``_SUCCESS`` or ``.crc`` files are included; folders are not.
    Listing is metadata only, done once on the driver as Spark's own file index does.
    """
    from pyarrow import fs

    filesystem, base = _filesystem(uri)
    info = filesystem.get_file_info(base)
    if info.type == fs.FileType.File:
        return [(info.base_name, int(info.size))]
    selector = fs.FileSelector(base, recursive=True)
    prefix = base.rstrip("/") + "/"
    return sorted(
        (i.path[len(prefix):] if i.path.startswith(prefix) else i.path, int(i.size))
        for i in filesystem.get_file_info(selector)
        if i.type == fs.FileType.File
    )


def _hash_partition(uri: str):
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = _filesystem(uri)
        single = filesystem.get_file_info(base).type == fs.FileType.File
        for batch in batches:
            sums = []
            for rel in batch["path"]:
                full = base if single else base.rstrip("/") + "/" + rel
                md5 = hashlib.md5()
                with filesystem.open_input_stream(full) as stream:
                    while chunk := stream.read(_READ_BYTES):
                        md5.update(chunk)
                sums.append(md5.hexdigest())
            yield batch.assign(md5=sums)

    return digest


def file_manifest(spark: SparkSession, uri: str, files_per_task: int = 64) -> DataFrame:
    """(path, bytes, md5) for every file below ``uri``.

    Files are spread over tasks and each is streamed through MD5 in fixed-size pieces, so a
    file of any size is hashed with constant memory.
    """
    files = list_files(uri)
    listing = spark.createDataFrame(files, "path string, bytes bigint")
    tasks = max(1, min(len(files) // files_per_task + 1, spark.sparkContext.defaultParallelism * 4))
    return listing.repartition(tasks, "path").mapInPandas(_hash_partition(uri), MANIFEST_SCHEMA)
