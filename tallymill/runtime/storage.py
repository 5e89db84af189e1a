"""Helpers for any Hadoop-compatible file system (HDFS, object stores, local)."""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subfolder in a directory listing."""

    name: str
    uri: str
    is_folder: bool
    size: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def iter_input_file_sizes(df: DataFrame) -> Iterator[int]:
    """Lazily yield the size in bytes of each input file of ``df``."""
    for uri in map(urlsplit, df._jdf.inputFiles()):
        path = f"{uri.scheme}://{uri.netloc}{unquote(uri.path)}"
        fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        yield fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_entries(spark: SparkSession, folder: str) -> list[DirectoryEntry]:
    """List the files and subfolders directly under ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = []
    for status in fs.listStatus(hadoop_path):
        uri = status.getPath().toUri().toString()
        name = unquote(uri.rpartition("/")[2])
        entries.append(DirectoryEntry(name, uri, status.isDirectory(), status.getLen()))
    return entries


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within its file system; raise if the target already exists."""
    (fs, source), (_, target) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot move {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file; raise if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
