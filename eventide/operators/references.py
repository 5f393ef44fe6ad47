"""Reference checks that stay cheap when one key is hot.

A row-level join of a large child table with its parent shuffles every child
row by the key, so a key holding a third of the rows lands in one task. Here
the child's distinct keys are found first (a partial aggregate folds a hot
key inside each task), compared with the parent, and only the keys that turn
out to be missing are joined back to the rows. They are written to the shared
folder first, so Spark knows their size when it plans that join: a small set is
broadcast and the child rows are never shuffled; a large one makes an ordinary
shuffle join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir


def missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``child`` absent from ``parent``."""
    present = child.select(key).where(F.col(key).isNotNull()).distinct()
    return present.join(parent.select(key), key, "left_anti")


def flag_missing(child: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """``child`` plus a boolean ``flag``: true when the row's ``key`` is null
    or not a key of ``parent``."""
    path = new_run_dir(child.sparkSession, "missing-keys")
    missing_keys(child, parent, key).write.parquet(path)
    missing = child.sparkSession.read.parquet(path).withColumn("_missing", F.lit(True))
    flagged = child.join(missing, key, "left")
    return flagged.withColumn(flag, F.col(key).isNull() | F.col("_missing").isNotNull()).drop("_missing")
