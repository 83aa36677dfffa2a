"""Reports as they stood on past dates, and what changed between two of them.

A state of the reports is what the files landed before a date give. All inputs are
parsed once, and every row is marked with the first date that it belongs to. The
rows of each date are counted once into summaries (``plans.summaries``), and the
state on a date is the sum of the summaries up to it. The sums of all dates are
taken together, so that a summary is shuffled once and not for every date.
"""

from __future__ import annotations

import collections
import datetime as dt
import threading
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import publish as P
from .plans import summaries as S
from .session import state_path
from .sources import commit_log as CL
from .sources import export_folder as X
from .sources import issue_export as IE

YEARS = tuple(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in range(2012, 2019))
DAWN = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
CHANGED = ("added", "removed")
AT_ONCE = 6  # reports whose jobs are submitted together: most of them are short


def _utc(date: dt.datetime) -> dt.datetime:
    """A date with its zone; one without is in UTC."""
    return date.astimezone(dt.timezone.utc) if date.tzinfo else date.replace(tzinfo=dt.timezone.utc)


class _States:
    """The reports' summaries on several dates; None stands for all files."""

    def __init__(self, spark: SparkSession, folder: str, dates: Sequence[dt.datetime | None]):
        self.spark, self.dates = spark, dates
        self.place = state_path(spark, "backfill", uuid.uuid4().hex)
        landed = X.read_landed_files(spark, folder)
        step = F.lit(None).cast("int")
        for i in range(len(dates) - 1, -1, -1):
            before = F.lit(True) if dates[i] is None else F.col("landed_at") < F.lit(dates[i])
            step = F.when(before, i).otherwise(step)
        self.tables, self.totals = {}, {}
        self.locks = collections.defaultdict(threading.Lock)
        for name, rows, origin in (
                ("commits", CL.commits_with_origin(X.read_log_lines(spark, folder)), "log_file"),
                ("issues", IE.issues_with_origin(X.read_tracker_items(spark, folder)),
                 "export_file")):
            files = landed.select(F.col("path").alias(origin), step.alias("step"))
            marked = rows.join(files, origin).where("step is not null")
            marked.write.partitionBy("step").parquet(f"{self.place}/{name}")
            self.tables[name] = spark.read.schema(marked.schema).parquet(f"{self.place}/{name}")

    def _totals(self, part: S.Part, parameters: dict) -> DataFrame:
        """A part's sums on all dates, counted once for all reports that are made from it."""
        key = part, P.made_from(part.table, parameters)
        with self.locks[key]:  # reports are computed side by side
            if key not in self.totals:
                table, steps = self.tables[part.table], range(len(self.dates))
                counts = reduce(DataFrame.unionByName, [
                    part.count(table.where(F.col("step") == n), **parameters)
                    .withColumn("step", F.lit(n)) for n in steps])
                totals = S.running_totals(counts, "step", steps)
                place = f"{self.place}/totals-{uuid.uuid4().hex}"
                totals.write.parquet(place)
                self.totals[key] = self.spark.read.schema(totals.schema).parquet(place)
            return self.totals[key]

    def reports(self, name: str, parameters: dict) -> list[DataFrame]:
        """One report on each of the dates."""
        steps = range(len(self.dates))
        parts = [[S.total_at(self._totals(part, parameters), n) for n in steps]
                 for part in S.SUMMARIES[name].parts]
        return [S.SUMMARIES[name].report(*[p[n] for p in parts], **parameters) for n in steps]


def backfill_reports(spark: SparkSession, folder: str, dates: Iterable[dt.datetime] = YEARS,
                     reports: Iterable[str] | None = None, output_root: str | None = None,
                     fmt: str = "json", parameters: P.Parameters | None = None) -> DataFrame:
    """Publish every report as it stood on each of ``dates``, from the files landed before.

    The outputs of a date lie in a folder of their own under ``output_root``; those of
    other dates stay as they are. Returns one row per date and report: as_of, report
    and rows, the number of rows stored.
    """
    names = list(reports) if reports is not None else list(S.SUMMARIES)
    days = sorted({_utc(d) for d in dates})
    root = output_root or f"{P.default_root(spark, fmt)}-as-of"
    states = _States(spark, folder, days) if days else None

    def published(name: str) -> list[tuple]:
        own = dict((parameters or {}).get(name, {}))
        return [(day, name, P.publish(report, as_of_root(root, day), name, fmt,
                                      source=P.made_from(folder, own)))
                for day, report in zip(days, states.reports(name, own))]

    with ThreadPoolExecutor(AT_ONCE) as pool:
        out = [row for rows in pool.map(published, names if states else []) for row in rows]
    return spark.createDataFrame(out, "as_of timestamp, report string, rows long")


def as_of_root(root: str, day: dt.datetime) -> str:
    """Where the reports of a date are published."""
    return f"{root.rstrip('/')}/{_utc(day):%Y-%m-%dT%H%M%S.%f}"


def report_changes(spark: SparkSession, folder: str, cutoff: dt.datetime = DAWN,
                   reports: Iterable[str] | None = None, output_root: str | None = None,
                   fmt: str = "json", parameters: P.Parameters | None = None) -> DataFrame:
    """What the files landed from ``cutoff`` on changed in every report.

    The changed rows of a report are published under its name, with column ``change``:
    taking the removed rows out of the old report and putting the added ones in gives
    the new one. Returns one row per report: report, old_rows, new_rows, added and removed.
    """
    names = list(reports) if reports is not None else list(S.SUMMARIES)
    root = output_root or f"{P.default_root(spark, fmt)}-changes"
    states = _States(spark, folder, [_utc(cutoff), None])

    def compared(name: str) -> tuple:
        own = dict((parameters or {}).get(name, {}))
        old, new = states.reports(name, own)
        columns = new.columns
        both = (old.withColumns({"old_n": F.lit(1), "new_n": F.lit(0)})
                .unionByName(new.withColumns({"old_n": F.lit(0), "new_n": F.lit(1)}))
                .groupBy(*columns).agg(F.sum("old_n").alias("old_n"), F.sum("new_n").alias("new_n")))
        place = f"{states.place}/{name}-rows"
        both.write.parquet(place)
        both = spark.read.schema(both.schema).parquet(place)
        more = F.col("new_n") - F.col("old_n")
        changed = (both.where(more != 0)
                   .withColumn("change", F.when(more > 0, CHANGED[0]).otherwise(CHANGED[1]))
                   .withColumn("copy_", F.explode(F.sequence(F.lit(1), F.abs(more)))))
        P.publish(changed.select("change", *columns), root, name, fmt,
                  source=P.made_from(folder, own))
        total = [F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in (
            F.col("old_n"), F.col("new_n"), F.greatest(more, F.lit(0)), F.greatest(-more, F.lit(0)))]
        return name, *both.agg(*total).first()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        counts = list(pool.map(compared, names))
    return spark.createDataFrame(
        counts, "report string, old_rows long, new_rows long, added long, removed long")
