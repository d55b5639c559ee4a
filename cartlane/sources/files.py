"""Small helpers for file-based tables and the marker files beside them."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """The table at `path`, or an empty table of `schema` if nothing was written there yet."""
    try:
        return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as it names it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _hadoop(spark, path)
    return bool(fs.exists(target))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`, sorted; none if it does not exist."""
    fs, target = _hadoop(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(target)) if fs.exists(target) else []


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name in one step; nobody sees it half filled."""
    fs, folder = _hadoop(spark, source)
    _, final = _hadoop(spark, target)
    fs.mkdirs(final.getParent())
    if not fs.rename(folder, final):
        raise OSError(f"cannot move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, target = _hadoop(spark, path)
    fs.mkdirs(target)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, target = _hadoop(spark, path)
    stream = fs.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file in one step; False if `path` is already taken.

    The text is written under another name first and then renamed, so nobody sees half a
    file, and of two writers only one succeeds.
    """
    jvm = spark.sparkContext._jvm
    draft = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    fs, source = _hadoop(spark, draft)
    stream = fs.create(source)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        source.toUri() if source.toUri().getScheme() else fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(source, jvm.org.apache.hadoop.fs.Path(path), keep_existing)
        return True
    except Py4JJavaError as err:
        if "FileAlreadyExistsException" not in err.java_exception.toString():
            raise
        fs.delete(source, False)
        return False


def files_below(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Sizes of the data files in each folder directly below `path`, by folder name."""
    fs, target = _hadoop(spark, path)
    found = {}
    for folder in fs.listStatus(target) if fs.exists(target) else []:
        if folder.isDirectory():
            sizes = [s.getLen() for s in fs.listStatus(folder.getPath()) if not s.getPath().getName().startswith(("_", "."))]
            found[folder.getPath().getName()] = sizes
    return found


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made itself."""
    fs, target = _hadoop(spark, path)
    fs.delete(target, True)
