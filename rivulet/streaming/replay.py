"""Tables replayed as live feeds: their rows land lot by lot in a folder that
streams read, and the streams are stopped and resumed halfway."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import scratch_path

LOTS = 4


@dataclass
class Feed:
    """A folder in which the rows of ``table`` land in the order of ``order``,
    an integer column expression.  ``last`` are rows that end the feed."""

    table: DataFrame
    order: Column
    folder: str
    last: DataFrame | None = None

    @classmethod
    def of(cls, table: DataFrame, order: Column, last: DataFrame | None = None) -> Feed:
        return cls(table, order, scratch_path(table.sparkSession, "feed"), last)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The feed as a stream of ``spark``, every lot whole."""
        return spark.readStream.schema(self.table.schema).option("recursiveFileLookup", "true").parquet(self.folder)

    def open(self) -> None:
        path, files = self._path(self.folder)
        files.mkdirs(path)

    def land(self, lots: int = LOTS) -> list[Callable[[], None]]:
        """Steps that each land one lot: rows of one stretch of the order."""
        least, greatest = self.table.agg(F.min(self.order), F.max(self.order)).first()
        if least is None:
            parts = [self.table] * lots
        else:
            lot = F.coalesce(F.least(F.floor((self.order - least) / ((greatest - least) // lots + 1)), F.lit(lots - 1)), F.lit(0))
            parts = [self.table.where(lot == i) for i in range(lots)]
        steps = [lambda i=i, part=part: self._add(part, i) for i, part in enumerate(parts)]
        return steps if self.last is None else [*steps[:-1], lambda: (steps[-1](), self._add(self.last, lots))]

    def _path(self, name: str):
        jvm = self.table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.table.sparkSession.sparkContext._jsc.hadoopConfiguration())

    def _add(self, rows: DataFrame, number: int) -> None:
        # Written aside and moved in one step, so that no stream sees half a lot.
        aside = f"{self.folder}-aside-{number}"
        rows.write.parquet(aside)
        path, files = self._path(aside)
        if not files.rename(path, self._path(f"{self.folder}/lot-{number}")[0]):
            raise OSError(f"could not move {aside}")


def in_two_runs(feeds: Sequence[Feed], start: Callable[[int], Mapping[str, StreamingQuery]], lots: int = LOTS) -> None:
    """Land all lots of ``feeds`` while the streams of ``start(run)`` work.
    Halfway they are stopped and started again, with run 2."""
    for feed in feeds:
        feed.open()
    steps = list(zip(*(feed.land(lots) for feed in feeds), strict=True))
    for run, part in ((1, steps[: lots // 2]), (2, steps[lots // 2 :])):
        queries = start(run)
        try:
            for step in part:
                for land in step:
                    land()
                for query in queries.values():
                    query.processAllAvailable()
        finally:
            for query in queries.values():
                query.stop()
