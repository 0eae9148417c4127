"""File utilities for any Hadoop-compatible file system: HDFS, an object store or local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint of the files' paths, sizes and modification times, without opening them."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    n_files, total_bytes, digest = files_df.selectExpr(
        "count(*)",
        "sum(length)",
        "hex(bit_xor(xxhash64(path, length, modificationTime)))",
    ).first()
    return f"{n_files} files, {total_bytes} bytes, listing {digest}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    atomic_replace(spark, temp_path.toString(), path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def atomic_replace(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a file to ``target``, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    hadoop.FileUtil.rename(fs, hadoop.Path(source), target_path, options)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` that readers ignore, and delete it on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
