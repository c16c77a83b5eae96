"""File system helpers built on the Hadoop API, so they work on any path Spark can read."""

import re
import uuid
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# Object stores, where a file is visible only once fully written and a rename is a copy.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme, resolved against the working directory."""
    file_system, location = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


def resolve_arrow_path(
    path: str, memory_map: bool = False
) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop path to an Arrow file system and path for tasks that open files directly."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=memory_map), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@="))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, location = resolve_hadoop_path(spark, path)
    return file_system.exists(location)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, location = resolve_hadoop_path(spark, path)
    if not file_system.exists(location):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(location)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, location = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(location).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    file_system, location = resolve_hadoop_path(spark, path)
    if not file_system.exists(location):
        return None
    stream = _get_raw_file_system(file_system).open(location)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers see either the old or new text in full."""
    file_system, location = resolve_hadoop_path(spark, path)
    content = text.encode()
    scheme = file_system.getUri().getScheme()
    if scheme in _OBJECT_STORE_SCHEMES:
        _create(file_system, location, content)
        return
    _, temp_path = resolve_hadoop_path(
        spark, f"{location.getParent()}/.draft-{uuid.uuid4().hex}"
    )
    _create(_get_raw_file_system(file_system), temp_path, content)
    if scheme == "file":
        rename(spark, temp_path.toString(), path)
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, location, options)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if not _get_raw_file_system(file_system).rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def _get_raw_file_system(file_system: JavaObject) -> JavaObject:
    """Bypass local checksums, whose sidecar files cannot be renamed atomically with the data."""
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system


def _create(file_system: JavaObject, location: JavaObject, content: bytes) -> None:
    stream = file_system.create(location)
    try:
        stream.write(content)
    finally:
        stream.close()
