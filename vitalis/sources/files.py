"""Files and folders in whatever file system a path names."""

from __future__ import annotations

import os
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def plain_path(path: str, encoded: bool = False) -> str:
    """One spelling for the several ways in which a local path is written; ``encoded`` for those that Spark's rows carry."""
    return re.sub("^file:/*", "/", unquote(path) if encoded else path).rstrip("/")


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    fs, p = file_system(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with all its text at once; False if it exists already, even if another writer was first by a moment.

    Other than local file systems must refuse to rename a file to a name that is taken, as HDFS does.
    """
    fs, final = file_system(spark, path)
    draft = file_system(spark, f"{final.getParent().toString()}/_draft-{uuid.uuid4().hex}")[1]
    stream = fs.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if fs.getUri().getScheme() != "file":
        return bool(fs.rename(draft, final))
    try:
        os.link(draft.toUri().getPath(), final.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(draft, False)
