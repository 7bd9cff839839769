"""Log of replication runs that the jobs write themselves, failures included."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

RUNS = "feed string, finished_at timestamp, ok boolean, loaded_to timestamp, error string"


class RunLog:
    """Runs appended under ``path``: one small JSON row each, so jobs of different feeds don't disturb each other."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def add(self, feed: str, error: str | None = None, loaded_to: str | None = None) -> None:
        """Add a run that has just ended; ``loaded_to`` is the latest change it has loaded."""
        row = self.spark.createDataFrame([(feed, error is None, loaded_to, error)], "feed string, ok boolean, loaded_to string, error string")
        stamped = row.withColumn("finished_at", F.current_timestamp()).withColumn("loaded_to", F.col("loaded_to").cast("timestamp"))
        stamped.coalesce(1).write.mode("append").json(self.path)

    @contextmanager
    def run(self, feed: str) -> Iterator[dict]:
        """Log what happens inside as one run of ``feed``; a failure is logged and raised again.

        The job may put ``loaded_to`` into the dictionary it gets.
        """
        told: dict = {}
        try:
            yield told
        except Exception as failure:
            self.add(feed, f"{type(failure).__name__}: {failure}"[:2000])
            raise
        self.add(feed, **told)

    def runs(self) -> DataFrame:
        """All runs; none before the first."""
        try:
            return self.spark.read.schema(RUNS).json(self.path)
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], RUNS)
            raise


class StreamRuns(StreamingQueryListener):
    """Logs every batch of a named stream as a run of the feed of that name, and its end if it failed."""

    def __init__(self, log: RunLog) -> None:
        self.log = log
        self.names: dict[str, str] = {}

    def onQueryStarted(self, event) -> None:
        if event.name:
            self.names[str(event.id)] = event.name

    def onQueryProgress(self, event) -> None:
        if event.progress.name and event.progress.numInputRows:
            self.log.add(event.progress.name)

    def onQueryIdle(self, event) -> None:
        """An idle stream has nothing to log."""

    def onQueryTerminated(self, event) -> None:
        name = self.names.pop(str(event.id), None)
        if name and event.exception:
            self.log.add(name, event.exception[:2000])
