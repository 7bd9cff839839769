"""A keyed Parquet table in parts, of which a load rewrites only those it changes.

Plain Parquet has no ``MERGE``.  Rows are therefore partitioned, by default by
their key, and a load replaces the partitions that its keys fall into with
Spark's dynamic partition overwrite; the files of all others stay as they are.

A stop may come at any time, so a load first writes the new parts aside, then
records a small state row with its number and cursor, and only then replaces
the parts.  The next access finishes a load that was stopped in between; one
stopped earlier has changed nothing.

Layout under the target folder::

    data/part=<p>/     the table (Parquet)
    staged/load=<n>/   the rows of the parts that load n replaced; no longer read once it is applied
    state/load=<n>/    one JSON row: load, cursor, rows, written_at
    applied/load=<n>/  says that load n has reached ``data``
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from granary.functions.columns import stamp_text

PART = "part"
STATE = "load int, cursor timestamp, rows bigint, written_at timestamp"


class KeyedTarget:
    """A table keyed by ``key`` whose rows carry a change stamp ``stamp``.

    ``part`` tells a row's partition.  By default it follows from the key:
    whole numbers go in runs of ``run`` ids, since ids are given in order and
    recent rows change most; other keys go into ``hashed`` partitions by hash.
    Choose them so that a partition makes a file or a few, and keep them for
    the life of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, stamp: str = "changed_at",
        part: Column | None = None, run: int = 1_000_000, hashed: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.stamp = stamp
        if part is None and isinstance(schema[key].dataType, IntegralType):
            part = F.floor(F.col(key) / run)
        elif part is None:
            part = F.pmod(F.xxhash64(key), F.lit(hashed))
        self.part = F.coalesce(part.cast("string"), F.lit("none"))

    # ------------------------------------------------------------------ state

    def _folder(self, *names: str) -> str:
        return os.path.join(self.path, *names)

    def _rows(self, folder: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).json(self._folder(folder))
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def states(self) -> DataFrame | None:
        """The state row of every load, or None before the first one."""
        return self._rows("state", STATE)

    def latest_state(self) -> tuple[int, dt.datetime | None] | None:
        """Number and cursor of the last load, finished first if it was stopped."""
        states = self.states()
        if states is None:
            return None
        last = states.orderBy(F.col("load").desc()).select("load", stamp_text("cursor").alias("cursor")).first()
        if last is None:
            return None
        applied = self._rows("applied", "load int")
        if applied is None or applied.where(F.col("load") == last["load"]).isEmpty():
            self._apply(last["load"])
        return last["load"], last["cursor"] and dt.datetime.fromisoformat(last["cursor"])

    def cursor(self) -> dt.datetime | None:
        """The cursor stored with the last load, or None before the first one."""
        state = self.latest_state()
        return state and state[1]

    # ------------------------------------------------------------------- rows

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema.fields, StructField(PART, StringType())])).parquet(folder)

    def current(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The table, or only some of its parts; empty before the first load.

        A later load replaces files, so read the table again after one.
        """
        if self.latest_state() is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self._read(self._folder("data"))
        if parts is not None:
            rows = rows.where(F.col(PART).isin(list(parts)))
        return rows.where(F.col(self.key).isNotNull()).drop(PART)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that some rows fall into."""
        return [part for (part,) in rows.select(self.part.alias(PART)).distinct().collect()]

    def replace(self, rows: DataFrame, parts: Iterable[str], cursor: dt.datetime | str | None = None) -> None:
        """Let ``rows`` be all that ``parts`` hold, and store ``cursor`` (by default the one before).

        ``rows`` may come from the table itself.  They are computed once and
        counted as they are written aside; only then are they brought together by part.
        """
        load, before = self.latest_state() or (0, None)
        cursor, load = cursor or before, load + 1
        names = [field.name for field in self.schema]
        # A row without a key stands in each part, so that a part without other rows is replaced too.
        blank = self.spark.createDataFrame([(part,) for part in parts], f"{PART} string")
        blank = blank.select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema], PART)
        staged = rows.select(*names, self.part.alias(PART)).unionByName(blank)
        told = Observation()
        counted = staged.observe(told, F.count(self.key).alias("rows"))
        counted.write.mode("overwrite").parquet(self._folder("staged", f"load={load}"))
        state = self.spark.range(1).select(
            F.lit(None if cursor is None else str(cursor)).cast("timestamp").alias("cursor"),
            F.lit(told.get["rows"]).cast("bigint").alias("rows"), F.current_timestamp().alias("written_at"),
        )
        state.coalesce(1).write.mode("overwrite").json(self._folder("state", f"load={load}"))
        self._apply(load)

    def _apply(self, load: int) -> None:
        staged = self._read(self._folder("staged", f"load={load}"))
        overwrite = staged.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        overwrite.partitionBy(PART).parquet(self._folder("data"))
        done = self.spark.range(1).select(F.current_timestamp().alias("at")).coalesce(1)
        done.write.mode("overwrite").json(self._folder("applied", f"load={load}"))
