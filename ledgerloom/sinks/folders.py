"""Arranging written folders through the session's own file system, whatever store it is."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Each step is one short call to the file system, so several wait for it at once.
_AT_ONCE = 16


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop, conf, hadoop.Path(path).getFileSystem(conf)


def move_folders(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Renames folders to places that do not exist yet; raises when one cannot be moved."""
    moves = list(moves)
    if not moves:
        return
    hadoop, _, fs = _file_system(spark, moves[0][0])

    def move(pair: tuple[str, str]) -> None:
        source, target = map(hadoop.Path, pair)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"cannot move {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(_AT_ONCE) as pool:
        list(pool.map(move, moves))


def copy_folder(spark: SparkSession, source: str, targets: Iterable[str]) -> None:
    """Copies a small folder to each target."""
    hadoop, conf, fs = _file_system(spark, source)
    with ThreadPoolExecutor(_AT_ONCE) as pool:
        list(pool.map(lambda t: hadoop.FileUtil.copy(fs, hadoop.Path(source), fs, hadoop.Path(t), False, conf), targets))


def existing(spark: SparkSession, paths: Iterable[str]) -> set[str]:
    """Those of the paths that exist."""
    paths = list(paths)
    if not paths:
        return set()
    hadoop, _, fs = _file_system(spark, paths[0])
    with ThreadPoolExecutor(_AT_ONCE) as pool:
        return {p for p, there in zip(paths, pool.map(lambda p: fs.exists(hadoop.Path(p)), paths)) if there}
