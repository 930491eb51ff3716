"""A folder of Parquet tables that the pipeline jobs read and write.

There is no transactional table format here, so the store keeps to
operations that Spark's file commit protocol makes safe:

* ``append`` and ``replace`` are ordinary Spark writes;
* ``overwrite_partitions`` uses dynamic partition overwrite, which rewrites
  only the partitions present in the written rows and leaves the rest alone;
* ``stage`` writes rows completely to a staging folder and then marks them.
  ``publish`` adds a staged run to a table of loads by one rename, so readers see
  a load whole or not at all.  ``swap_in`` overwrites the partitions of a table
  with a staged run's, and can be repeated;
* a staged run can say what it replaces: the whole table (``rebuild``,
  ``replace_via_copy``) or some of its folders (``merge_parts``).  Publishing it first
  moves those beside the table, so old and new rows never stand together.

A stop at any step leaves the marked run, and the next job finishes it before it does
anything else (``publish_pending``).  The columns of a table are kept beside its files,
because files of an empty table have none.

Partitioned writes carry a ``rebalance`` hint: adaptive execution then splits
an oversized partition (a hot ingest date) over several tasks and merges
tiny ones, so neither one task nor many small files dominate.  Rows that are laid
out by partition already (``arranged``, see ``lies_by_partition``) are written as they are,
without that shuffle.  A task keeps the files of several partitions open, so it need not
sort its rows by partition first, which would hold a whole split in memory.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAGING = "_staging"
STAGED_MARK = "_STAGED"
PUBLISHED_MARK = "_PUBLISHED"
# Lists the folders of the table that a staged run replaces, one a line.
REPLACES = "_REPLACES"
WHOLE_TABLE = "."
COLUMNS = "_COLUMNS"
# Makes smaller files than Spark's default codec.
CODEC = "zstd"
# Partitions that one task writes at a time; it sorts only the rows that come after so many.
OPEN_FILES = 100
# Files that a write without a shuffle may make for each partition, on average.
MOST_PIECES = 1.25


def by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of each partition together, so a write makes few files."""
    return df.hint("rebalance", *partition_by)


def lies_by_partition(df: DataFrame, partition_by: list[str]) -> bool:
    """Whether rows lie by partition as they are, so a write makes few files without a shuffle.

    That is so where a table has grown in the order of its partitions, or is read from one with the same
    partitions.  It is counted, in one pass over those columns.
    """
    pieces = df.select(F.spark_partition_id().alias("_task"), *partition_by).distinct()
    found = pieces.agg(F.count("*").alias("pieces"), F.count_distinct(F.struct(*partition_by)).alias("parts")).first()
    return found.pieces <= MOST_PIECES * found.parts


class TableStore:
    """Parquet tables under one root folder, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Spark's default timestamps have no row-group statistics, so no filter on write times would skip data.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- locations ---------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether a table has been written; an empty folder is none."""
        folder = self._Path(self.path(name))
        return self._fs.exists(folder) and len(self._fs.listStatus(folder)) > 0

    # -- reads -------------------------------------------------------------
    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Read a table with its declared schema, columns in declared order.

        Passing the schema keeps partition columns typed even when the only
        partition is NULL, and lets an empty table read back with its columns.
        """
        return self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)

    def read_partition(self, name: str, part: str, schema: T.StructType, one_task_bytes: int = 0) -> DataFrame:
        """Read one partition folder of a table without listing the others; no rows if there is none.

        A folder with less than ``one_task_bytes`` is read as one Spark partition, so grouping its rows needs no shuffle.
        """
        folder = f"{self.path(name)}/{part}"
        if not self._fs.exists(self._Path(folder)):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(folder)
        small = self._fs.getContentSummary(self._Path(folder)).getLength() < one_task_bytes
        return rows.coalesce(1) if small else rows

    def stored_schema(self, name: str) -> T.StructType | None:
        """Columns that a table was last written with; None if an empty table has kept none."""
        folders = [self.path(name), *(f"{self.path(name)}/load={load}" for load in self.loads(name))]
        for folder in folders:
            if self._fs.exists(self._Path(folder, COLUMNS)):
                return T.StructType.fromJson(json.loads(self._text(f"{folder}/{COLUMNS}")))
        try:
            return self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def read_stored(self, name: str) -> DataFrame:
        """Read a table with the columns it was last written with."""
        return self.spark.read.schema(self.stored_schema(name) or T.StructType()).parquet(self.path(name))

    # -- writes ------------------------------------------------------------
    @staticmethod
    def _writer(df: DataFrame, partition_by: list[str] | None, arranged: bool = False):
        if partition_by:
            df = df if arranged else by_partition(df, partition_by)
        writer = df.write.option("compression", CODEC)
        return writer.partitionBy(*partition_by) if partition_by else writer

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        self._writer(df, partition_by).mode("append").parquet(self.path(name))

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Rebuild a table in full.  ``df`` must not read the table it replaces."""
        (self._writer(df, partition_by).mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(self.path(name)))
        self._put(f"{self.path(name)}/{COLUMNS}", df.schema.json())

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Rewrite only the partitions that occur in ``df``; other partitions stay as they are.

        They are written as ``df`` lays them out; see ``by_partition``.
        """
        (self._writer(df, partition_by, arranged=True).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))

    def replace_via_copy(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                         arranged: bool = False) -> str:
        """Replace a table with rows that may be read from it.

        The new version is staged in full and then takes the table's place by
        two renames; the previous version stays beside it under the returned name.
        """
        run = new_run_id()
        self.stage(df, name, partition_by, run, replaces=[WHOLE_TABLE], arranged=arranged)
        self.take_place(name, run)
        return f"{name}.previous-{run}"

    # -- recoverable writes -----------------------------------------------
    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None, run_id: str,
              replaces: list[str] | None = None, arranged: bool = False) -> str:
        """Write rows for a later ``publish`` into a staging folder, then mark them complete.

        ``replaces`` names the folders of the table that must go when the run is published.
        """
        folder = f"{self.path(name)}{STAGING}/{run_id}"
        self._writer(df, partition_by, arranged).mode("overwrite").parquet(folder)
        self._put(f"{folder}/{COLUMNS}", df.schema.json())
        if replaces:
            self._put(f"{folder}/{REPLACES}", "\n".join(replaces))
        self._put(f"{folder}/{STAGED_MARK}", "")
        return folder

    def staged_runs(self, name: str) -> list[str]:
        """Runs whose rows are completely staged but not yet fully published."""
        base = self._Path(f"{self.path(name)}{STAGING}")
        if not self._fs.exists(base):
            return []
        folders = [status.getPath() for status in self._fs.listStatus(base)]
        return sorted(f.getName() for f in folders if self._fs.exists(self._Path(f, STAGED_MARK))
                      and not self._fs.exists(self._Path(f, PUBLISHED_MARK)))

    def replaced_by(self, name: str, run_id: str) -> list[str]:
        """Folders of the table that a staged run replaces."""
        mark = f"{self.path(name)}{STAGING}/{run_id}/{REPLACES}"
        return self._text(mark).splitlines() if self._fs.exists(self._Path(mark)) else []

    def _retire(self, name: str, run_id: str) -> None:
        """Move what a staged run replaces beside the table; repeating it moves only what is left."""
        previous = f"{self.path(name)}.previous-{run_id}"
        for folder in self.replaced_by(name, run_id):
            if folder == WHOLE_TABLE:
                if self.exists(name) and not self._fs.exists(self._Path(previous)):
                    self._move(self.path(name), previous)
            elif self._fs.exists(self._Path(f"{self.path(name)}/{folder}")):
                self._fs.mkdirs(self._Path(f"{previous}/{folder}").getParent())
                self._move(f"{self.path(name)}/{folder}", f"{previous}/{folder}")

    def take_place(self, name: str, run_id: str) -> None:
        """Let a staged run become the table, in place of what it replaces."""
        self._retire(name, run_id)
        self._move(f"{self.path(name)}{STAGING}/{run_id}", self.path(name))

    def publish(self, name: str, run_id: str) -> None:
        """Add a staged run to a table of loads, as its folder ``load=run-<id>``, once what it replaces is gone."""
        self._retire(name, run_id)
        self._fs.mkdirs(self._Path(self.path(name)))
        self._move(f"{self.path(name)}{STAGING}/{run_id}", f"{self.path(name)}/load=run-{run_id}")

    def publish_pending(self, name: str) -> list[str]:
        """Publish every staged run of a table of loads; returns their ids."""
        runs = self.staged_runs(name)
        for run in runs:
            self.publish(name, run)
        return runs

    def add_load(self, df: DataFrame, name: str, partition_by: list[str] | None = None, arranged: bool = False) -> str:
        """Append rows to a table of loads as one load; returns its run id."""
        run = new_run_id()
        self.stage(df, name, partition_by, run, arranged=arranged)
        self.publish(name, run)
        return run

    def loads(self, name: str) -> list[str]:
        """The loads of a table, by the value of their ``load`` column."""
        folders = [s.getPath().getName() for s in self._fs.listStatus(self._Path(self.path(name)))]
        return sorted(f.removeprefix("load=") for f in folders if f.startswith("load="))

    def parts(self, name: str) -> set[str]:
        """The partition folders of a table of loads, as ``load=.../column=value``."""
        found = self._fs.globStatus(self._Path(f"{self.path(name)}/load=*/*=*")) or []
        return {f"{path.getParent().getName()}/{path.getName()}" for path in (status.getPath() for status in found)}

    def rebuild(self, df: DataFrame, name: str, partition_by: list[str] | None = None, arranged: bool = False) -> str:
        """Replace a table of loads by one load; ``df`` may read from it. Returns the run id.

        Runs that stopped earlier must be published before ``df`` is read.
        """
        run = new_run_id()
        self.stage(df, name, partition_by, run, replaces=[WHOLE_TABLE], arranged=arranged)
        self.publish(name, run)
        return run

    def merge_parts(self, df: DataFrame, name: str, partition_by: list[str], parts: list[str]) -> str:
        """Replace some partition folders of a table of loads by one load with their rows; returns its run id."""
        run = new_run_id()
        self.stage(df, name, partition_by, run, replaces=parts)
        self.publish(name, run)
        return run

    def swap_in(self, name: str, run_id: str, schema: T.StructType, partition_by: list[str]) -> None:
        """Overwrite the partitions that a staged run holds; repeating it gives the same table.

        Staged files hold one partition each, so their rows need no shuffle.
        """
        self.overwrite_partitions(self.read(f"{name}{STAGING}/{run_id}", schema), name, partition_by)
        self._put(f"{self.path(name)}{STAGING}/{run_id}/{PUBLISHED_MARK}", "")

    def _move(self, source: str, target: str) -> None:
        """Rename a folder; Hadoop reports some failures only by returning false."""
        if self._fs.exists(self._Path(target)) or not self._fs.rename(self._Path(source), self._Path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def _put(self, path: str, text: str) -> None:
        """Write a small text file."""
        stream = self._fs.create(self._Path(path), True)
        stream.write(bytearray(text, "utf-8"))
        stream.close()

    def _text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


def new_run_id() -> str:
    return uuid.uuid4().hex
