"""Stored tables that keep their names while their contents are replaced.

A warehouse is a folder on shared storage. Each of its tables is a set of
parts, and each part a folder of Parquet files that never changes once it is
written. A log names the current folders, so one append to it replaces any parts of any
tables together, and a run that stops before that leaves every table as it
was. Large tables are split by a hash of their key: a refresh then reads and
writes only the parts that hold changed keys.

``publish`` gives each table a view in the session catalog. Where that catalog
is kept (a metastore), later applications find the views there; elsewhere they
call ``publish`` once. One run at a time may write to a warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.sources.tables import read_table, storage_root

#: Part -> folders, each relative to the warehouse.
Parts = dict[int, list[str]]

_LOG = "number long, table_name string, part int, folders array<string>, of int, state map<string, string>"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        """``root`` defaults to a folder under ``spark.checkpoint.dir``, the same one for every application.

        Spark itself checkpoints to a subfolder of its own for each application;
        that one is used only where the setting is missing.
        """
        self.spark = spark
        shared = spark.conf.get("spark.checkpoint.dir", None) or storage_root(spark)
        self.root = (root or f"{shared.rstrip('/')}/cartwright/warehouse").rstrip("/")
        self._entries: list | None = None

    def _log(self, name: str | None = None) -> list:
        """The latest entry of each part: as many rows as there are parts, whatever their size.

        It is read once, so all reads through one object see the same state of
        the warehouse, apart from what that object commits itself.
        """
        if self._entries is None:
            log = read_table(self.spark, f"{self.root}/_log")
            latest = F.max_by(F.struct("*"), "number").alias("entry")
            self._entries = [] if log is None else log.groupBy("table_name", "part").agg(latest).select("entry.*").collect()
        return [row for row in self._entries if name in (None, row.table_name)]

    def parts(self, name: str) -> Parts:
        return {row.part: row.folders for row in self._log(name)}

    def split(self, name: str) -> int:
        """Into how many parts the keys of a table are dealt."""
        return max((row["of"] for row in self._log(name)), default=1)

    def state(self, name: str) -> dict[str, str]:
        """What the last run that wrote to the table noted about it."""
        return max(((row.number, row.state) for row in self._log(name)), key=lambda x: x[0], default=(0, {}))[1]

    def read_folders(self, folders: Iterable[str]) -> DataFrame | None:
        paths = [f"{self.root}/{folder}" for folder in sorted(folders)]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame | None:
        """A table as it is now, or only some of its parts; None if there is nothing to read."""
        current = self.parts(name)
        return self.read_folders({f for part in (current if parts is None else parts) for f in current.get(part, [])})

    def _deal(self, name: str, rows: DataFrame, key: str, of: int) -> Parts:
        return self._write_parts(name, rows.withColumn("_part", self._part(key, of)).repartition("_part"))

    def _write_parts(self, name: str, dealt: DataFrame) -> Parts:
        folder = self._new_folder(name)
        dealt.write.partitionBy("_part").parquet(f"{self.root}/{folder}")
        written = read_table(self.spark, f"{self.root}/{folder}")
        found = [] if written is None else written.select("_part").distinct().collect()
        return {part: [f"{folder}/_part={part}"] for (part,) in found}

    @staticmethod
    def _part(key: str, of: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(of)).cast("int")

    @staticmethod
    def _new_folder(name: str) -> str:
        return f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, rows: DataFrame, key: str | None = None, of: int = 1) -> Parts:
        """Write a whole table to new folders and return those; readers see them only after ``commit``.

        With ``of`` above 1, the rows are dealt into so many parts by a hash of
        ``key``, one file each. An empty table keeps one part, which holds its
        columns.
        """
        parts = self._deal(name, rows, key, of) if of > 1 else {}
        if not parts:
            parts = {0: [self._new_folder(name)]}
            (rows if of == 1 else rows.limit(0)).write.parquet(f"{self.root}/{parts[0][0]}")
        return parts

    def parts_with(self, name: str, keys: DataFrame, key: str) -> list[int]:
        """The parts of a table in which the keys of ``keys`` stand, if anywhere."""
        return [row[0] for row in keys.select(self._part(key, self.split(name))).distinct().collect()]

    def merge(self, name: str, batch: DataFrame, key: str) -> Parts:
        """New folders for the parts that hold keys of ``batch``; its rows replace those with the same key.

        The batch is stored first, since both the choice of parts and the
        merge need it. No other part is read. Stored and new rows meet where
        their part is written, so neither is shuffled for a join before.
        """
        of = self.split(name)
        new = self._deal(f"{name}/changes", batch, key, of)
        changed, stored = self.read_folders(f for folders in new.values() for f in folders), self.read(name, new)
        if changed is None or stored is None:
            return new
        both = stored.withColumn("_new", F.lit(False)).unionByName(changed.withColumn("_new", F.lit(True)))
        dealt = both.withColumn("_part", self._part(key, of)).repartition("_part")
        replaced = F.max("_new").over(Window.partitionBy("_part", key)) & ~F.col("_new") & F.col(key).isNotNull()
        return self._write_parts(name, dealt.withColumn("_replaced", replaced).where(~F.col("_replaced")).drop("_new", "_replaced"))

    def append(self, name: str, rows: DataFrame, key: str) -> Parts:
        """New folders beside the current ones of each part that gets rows."""
        current, new = self.parts(name), self._deal(name, rows, key, self.split(name))
        return {part: [*current.get(part, []), *folders] for part, folders in new.items()}

    def commit(self, changes: dict[str, Parts], of: dict[str, int] | None = None, state: dict[str, str] | None = None) -> None:
        """Make the new parts of all named tables current at once.

        ``of`` names the tables that are replaced whole, with their number of
        parts: what they held before is no longer read.
        """
        number = max((row.number for row in self._log()), default=0) + 1
        rows = []
        for name, parts in changes.items():
            split = (of or {}).get(name)
            gone = {part: [] for part in self.parts(name)} if split else {}
            rows += [(number, name, part, folders, split or self.split(name), state or {}) for part, folders in (gone | parts).items()]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self._entries = None

    def write_by_landing_time(self, name: str, rows: DataFrame) -> Parts:
        """Like ``write`` for raw rows: one subfolder for each month of ``loaded_at``, in the column ``landed_month``.

        Filters on that column skip whole months, and rows are sorted by
        landing time, so filters on ``loaded_at`` skip most of a month's row
        groups. They are dealt in ranges of that time, so a busy month is
        written by many tasks.
        """
        folder = self._new_folder(name)
        dated = rows.withColumn("landed_month", F.trunc("loaded_at", "month"))
        ordered = dated.repartitionByRange("loaded_at").sortWithinPartitions("landed_month", "loaded_at")
        ordered.write.partitionBy("landed_month").parquet(f"{self.root}/{folder}")
        if read_table(self.spark, f"{self.root}/{folder}") is not None:
            return {0: [folder]}
        return self.write(name, dated)

    def replace(self, tables: dict[str, DataFrame], state: dict[str, str] | None = None) -> dict[str, DataFrame]:
        """Store whole tables under their names, all or none, and read them back."""
        written = {name: self.write(name, rows) for name, rows in tables.items()}
        self.commit(written, of=dict.fromkeys(written, 1), state=state)
        self.publish(names=written)
        return {name: self.read_folders(parts[0]) for name, parts in written.items()}

    def publish(self, database: str = "cartwright", names: Iterable[str] | None = None) -> list[str]:
        """Point the view ``database.<table>`` at the current folders of every table, or of those named."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_views'")
        tables: dict[str, list[str]] = {}
        for row in self._log():
            if names is None or row.table_name in names:
                tables.setdefault(row.table_name, []).extend(row.folders)
        for name, folders in tables.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{self.root}/{{{','.join(sorted(folders))}}}`")
        return sorted(tables)
