"""Keep the keyed table readable as of the end of its last days, in storage that does not grow.

Each readable day has a snapshot of its own: per key and column the latest
value with its time, and the last delete.  A delivered micro-batch is folded
into the snapshots of its days and of all later readable ones, so changes that
arrive late or again take their place by time on every day.  Folders are never
altered.  New ones are written, then listed together as the next version, so a
run that fails half-way leaves the earlier version in force.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import keyed as K
from rosterline.session import fresh_location, remove_location
from rosterline.sources.tables import read_written

#: The day of the starting rows, before every change.
START = -1_000_000
DAY_MICROS = 86_400_000_000
LISTED = "version bigint, day int, path string"


def change_day(ord_: Column) -> Column:
    """UTC day of a change, in days since 1970."""
    return F.floor(F.unix_micros(ord_["ts"]) / F.lit(DAY_MICROS)).cast("int")


class DailySnapshots:
    """The table below ``location``, readable as of the end of its last ``keep`` days with changes.

    One writer delivers at a time; any number of jobs may read.  Without
    ``rows``, a writer goes on from the newest snapshots at ``location``.
    """

    def __init__(self, spark: SparkSession, location: str, rows: DataFrame | None = None, keep: int = 3):
        if keep < 1:
            raise ValueError("keep at least one day")
        self.spark, self.location, self.keep = spark, location, keep
        self._made: set[str] = set()
        self._unneeded: dict[str, float] = {}
        self.version, self.held = self._listed()
        if rows is not None:
            if self.held:
                raise ValueError(f"{location} already holds a table")
            self._list({START: self._write(K.fold_states(K.change_states(K.base_changes(rows))), "snapshot")})
        elif not self.held:
            raise ValueError(f"{location} holds no table yet; give its starting rows")

    def _listed(self) -> tuple[int, dict[int, str]]:
        listed = read_written(self.spark, f"{self.location}/versions", LISTED)
        newest = listed.agg(F.max("version")).first()[0]
        if newest is None:
            return 0, {}
        return newest, {r.day: r.path for r in listed.where(F.col("version") == newest).collect()}

    def _write(self, rows: DataFrame, name: str) -> str:
        path = fresh_location(self.spark, f"table_{name}")
        self._made.add(path)
        rows.write.parquet(path)
        return path

    def _list(self, held: dict[int, str]) -> None:
        """Put ``held`` in force: one file, so that readers see all of it or nothing."""
        self.version += 1
        (self.spark.createDataFrame([(self.version, day, path) for day, path in held.items()], LISTED)
         .coalesce(1).write.mode("append").parquet(f"{self.location}/versions"))
        self._unneeded |= {path: time.monotonic() for path in set(self.held.values()) - set(held.values())}
        self.held = held

    def deliver(self, changes: DataFrame) -> None:
        """Fold a micro-batch of changes, of any days, into the readable days; delivering it again changes nothing."""
        path = self._write(changes.withColumn("day", change_day(F.col("ord"))), "batch")
        batch = self.spark.read.schema(f"{K.CHANGE_SCHEMA}, day int").parquet(path)
        days = [r.day for r in batch.select("day").distinct().collect()]
        known = [day for day in self.held if day != START]
        held = {}
        for day in sorted({*known, *days})[-self.keep:]:
            earlier = self.held[max(d for d in self.held if d <= day)]
            if day in self.held and min(days, default=day + 1) > day:
                held[day] = earlier
            else:
                states = self.spark.read.parquet(earlier).unionByName(K.change_states(batch.where(F.col("day") <= day)))
                held[day] = self._write(K.fold_states(states), "snapshot")
        if len(held) < self.keep:  # a late batch may still add a day before the first one
            held[START] = self.held[START]
        if held != self.held:
            self._list(held)
        self._unneeded[path] = time.monotonic()

    def clean_up(self, grace: float = 86_400.0) -> list[str]:
        """Delete snapshots and batches that no readable day has needed for ``grace`` seconds.

        The grace lets reads that began earlier finish; make it longer than the
        longest read.  Only folders that this object has written are deleted.
        Unneeded ones of earlier runs are returned, for whoever owns them.
        """
        for path in [p for p, since in self._unneeded.items() if time.monotonic() - since >= grace and p in self._made]:
            remove_location(self.spark, path)
            self._made.remove(path)
            del self._unneeded[path]
        return sorted(set(self._unneeded) - self._made)

    def read(self) -> DataFrame:
        """``day`` and the table's 12 columns, for every readable day."""
        days = [K.live_rows(self.spark.read.parquet(path)).select(F.date_from_unix_date(F.lit(day)).alias("day"), "*")
                for day, path in sorted(self.held.items()) if day != START]
        if not days:
            rows = K.live_rows(self.spark.read.parquet(self.held[START]))
            return rows.select(F.lit(None).cast("date").alias("day"), "*").limit(0)
        out = days[0]
        for rows in days[1:]:
            out = out.unionByName(rows)
        return out
