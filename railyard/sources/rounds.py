"""A stream of poll rounds, one row each time a poll is due.

Spark keeps the number of the last finished round in the stream's checkpoint. A stream
that was stopped goes on with the next round: none is skipped and none is repeated.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class RoundReader(DataSourceStreamReader):
    """Rounds ``first`` to ``last`` (if given), ``every`` so many seconds from the epoch second ``start`` on."""

    def __init__(self, options: dict):
        self.first = int(options.get("first", 0))
        self.last = int(options["last"]) if "last" in options else None
        self.start, self.every = float(options.get("start", 0)), float(options.get("every", 1800))

    def initialOffset(self) -> dict:
        return {"next": self.first}

    def latestOffset(self) -> dict:
        """The first round that is not due yet."""
        due = self.first + max(0, int((time.time() - self.start) // self.every) + 1)
        return {"next": due if self.last is None else min(due, self.last + 1)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["next"], end["next"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield from ((n,) for n in range(*partition.value))


class PollRounds(DataSource):
    @classmethod
    def name(cls) -> str:
        return "poll_rounds"

    def schema(self) -> str:
        return "poll_id long"

    def streamReader(self, schema) -> RoundReader:
        return RoundReader(self.options)


def poll_rounds(spark: SparkSession, **options) -> DataFrame:
    """The stream of due rounds; options as for ``RoundReader``."""
    spark.dataSource.register(PollRounds)
    return spark.readStream.format("poll_rounds").options(**options).load()
