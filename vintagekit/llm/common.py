"""Helpers the corpus operators share: memo tables, id ranges, and files on shared storage."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import vintagekit
from vintagekit.runtime import scratch_dir


_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let executors import this package, also where it is installed on the driver only."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        root = os.path.dirname(os.path.dirname(os.path.abspath(vintagekit.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="vintagekit-"), "vintagekit-package")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "vintagekit"))
        _sent_to.add(context.applicationId)


def arrow_udf(returns: str) -> Callable:
    """``pyspark.sql.functions.arrow_udf`` for functions that use this package."""
    send_package(SparkSession.active())
    return F.arrow_udf(returns)


def map_in_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``DataFrame.mapInArrow`` for functions that use this package."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, kept until ``limit`` keys are held; then it starts afresh.

    Words repeat, so a task computes most of its per-word work once. The limit bounds memory only.
    """

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


_resident: dict = {}


def resident(build: Callable, *args):
    """``build(*args)``, kept by this process until another call asks for something else.

    Python workers outlive tasks, so a model is loaded once, and only the latest one takes memory.
    """
    if (build, args) not in _resident:
        _resident.clear()
        _resident[build, args] = build(*args)
    return _resident[build, args]


def utf8(text: Column) -> Column:
    """Text as UTF-8 bytes, NULL as no bytes."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def id_splits(df: DataFrame, key: str) -> list:
    """Ascending values of ``key`` that cut the table into about equal ranges, the largest included.

    There are at most as many as shuffle partitions, so the list is small whatever the table's
    size. Empty when no row has a key.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit((i + 1) / parts) for i in range(parts)])
    row = df.agg(F.percentile_approx(F.col(key), steps, F.lit(20 * parts + 10_000)).alias("s")).first()
    return sorted(set(row.s or []))


def range_number(key: Column, splits: list) -> Column:
    """Number of the range ``key`` falls in: how many splits lie below it. NULL goes to range 0."""
    if not splits:
        return F.lit(0)
    below = F.filter(F.array(*[F.lit(s) for s in splits]), lambda s: s < key)
    return F.coalesce(F.size(F.when(key.isNotNull(), below)), F.lit(0)).cast("int")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file path as Spark writes it, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint root."""
    path = scratch_dir(spark, name)
    store, inner = file_system(path)
    store.create_dir(inner, recursive=True)
    return path


def unique_file(folder: str, number: int, suffix: str) -> str:
    """A file name no other task attempt uses, so a retried or speculative task never clashes.

    A file counts only if the task that wrote it reported it; others are left-overs.
    """
    return f"{folder.rstrip('/')}/part-{number:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def one_task_each(files: DataFrame, number: str) -> DataFrame:
    """Give every row of a short file list its own task; ``number`` counts the files from 0."""
    count = files.agg(F.max(number)).first()[0]
    return files.repartitionById((count or 0) + 1, F.col(number).cast("int"))
