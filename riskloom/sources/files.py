"""What jobs need from the shared file system beside reading and writing tables."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop file system of a path, and the path as it wants it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def _newest(fs, folder) -> tuple[int, float]:
    """Number and last sign of life of the newest lease; 0 where there is none."""
    if not fs.exists(folder):
        return 0, 0.0
    found = [(int(s.getPath().getName()), s.getModificationTime() / 1000) for s in fs.listStatus(folder) if s.getPath().getName().isdigit()]
    return max(found, default=(0, 0.0))


@contextmanager
def lease(spark: SparkSession, folder: str, expires: float = 120.0) -> Iterator[bool]:
    """Try to be the only job that works on ``folder``; yields whether that worked.

    A lease is a numbered file that only one job can create. Its holder renews
    it while it works. A job that was stopped no longer does, so that after
    ``expires`` seconds another job may create the file with the next number.
    """
    fs, leases = file_system(spark, f"{folder}/leases")
    number, alive = _newest(fs, leases)
    if number and time.time() - alive < expires:
        yield False
        return
    _, mine = file_system(spark, f"{folder}/leases/{number + 1}")
    try:
        fs.create(mine, False).close()
    except Py4JJavaError as refused:
        if "FileAlreadyExists" not in str(refused.java_exception):
            raise
        yield False
        return
    done = threading.Event()

    def renew() -> None:
        while not done.wait(expires / 6):
            fs.setTimes(mine, int(time.time() * 1000), -1)

    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        yield True
    finally:
        done.set()
        keeper.join()
        fs.delete(mine, False)
