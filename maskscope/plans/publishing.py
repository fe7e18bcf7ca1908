"""Published report runs: readers get all reports of one finished run, never a mix.

Every run writes to a folder of its own. Once all its reports are there, a
commit record makes it the current one; a run that breaks off has no record and
stays invisible. Finished runs stay readable by their number.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.operators import reports as rep
from maskscope.plans.reports import DEFAULT_CLIENT, DEFAULT_END, DEFAULT_START, stored_counts
from maskscope.sources.tables import TableSource, table_source


class PublishedReports:
    """A folder of report runs with one writer at a time and any number of readers.

    ``started`` and ``finished`` hold one small record per run, which Spark
    puts in place as a whole; a run's number is never given twice.
    """

    RECORD = "folder string, reports array<string>, run int"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _records(self, kind: str) -> dict[int, tuple[str, list[str]]]:
        try:
            rows = self.spark.read.schema(self.RECORD).parquet(f"{self.path}/{kind}").collect()
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        return {r["run"]: (r["folder"], r["reports"]) for r in rows}

    def _record(self, kind: str, run: int, folder: str, reports: list[str]) -> None:
        row = self.spark.createDataFrame([(folder, reports)], "folder string, reports array<string>")
        row.coalesce(1).write.parquet(f"{self.path}/{kind}/run={run}")

    @contextmanager
    def new_run(self) -> Iterator[ReportRun]:
        """A run to write reports to; it is published when the block ends without an error."""
        number = max(self._records("started"), default=0) + 1
        run = ReportRun(number, f"{self.path}/runs/{number}-{uuid.uuid4().hex[:8]}")
        self._record("started", number, run.folder, [])
        yield run
        self._record("finished", number, run.folder, run.written)

    def runs(self) -> list[int]:
        """Numbers of the finished runs."""
        return sorted(self._records("finished"))

    def read(self, run: int | None = None) -> tuple[int, dict[str, DataFrame]]:
        """All reports of the last finished run, or of the one with this number.

        The run is chosen once, so what it returns doesn't change when another run is published.
        """
        finished = self._records("finished")
        if not finished or (run is not None and run not in finished):
            raise LookupError(f"no finished run{'' if run is None else f' {run}'} under {self.path}")
        chosen = max(finished) if run is None else run
        folder, names = finished[chosen]
        return chosen, {name: self.spark.read.parquet(f"{folder}/{name}") for name in names}

    def summary(self) -> DataFrame:
        """Per report of the last finished run: its number, the rows and the events they sum up."""
        number, reports = self.read()
        parts = [
            df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("events")).select(
                F.lit(name).alias("report"), F.lit(number).alias("visible_run"), "rows", "events"
            )
            for name, df in reports.items()
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


class ReportRun:
    """One run while it is being written."""

    def __init__(self, number: int, folder: str):
        self.number = number
        self.folder = folder
        self.written: list[str] = []

    def write(self, reports: Mapping[str, DataFrame]) -> None:
        for name, report in reports.items():
            report.write.parquet(f"{self.folder}/{name}")
            self.written.append(name)


def client_reports(
    spark: SparkSession, root: str | TableSource | None, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> dict[str, DataFrame]:
    """The four reports of one client and window by name, from one pass over each event table."""
    counts = stored_counts(spark, root, client_code, start, end)
    return rep.all_reports(counts, table_source(spark, root).site_lookup())


def publish_masked_report(
    spark: SparkSession, root: str | TableSource | None, path: str, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> int:
    """Count one client's rules, write the four reports and switch readers to them. Returns the run's number."""
    with PublishedReports(spark, path).new_run() as run:
        run.write(client_reports(spark, root, client_code, start, end))
    return run.number
