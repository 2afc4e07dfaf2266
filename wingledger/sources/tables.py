"""Output tables stored as one folder of plain partitioned Parquet per run, so reruns never need to delete data::

    staged_members/run=20220803T060000.000000/batch_id=20220802/layout=USA/part-....parquet
    staged_members/run=20220804T060000.000000/batch_id=20220803/layout=USA/part-....parquet

A run is written to a hidden folder and published by renaming it, so a failed job leaves the table unchanged. A rerun
records the partitions it overwrites in a manifest in its own folder, and Spark prunes those from earlier runs. A table
supports one writer at a time and requires a file system with atomic renames.
"""

import json
import logging
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime, timezone
from functools import cached_property
from itertools import product, takewhile
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    StructField,
    StructType,
    TimestampType,
)

from wingledger.schemas import LONG, STRING, conform_to_schema, build_schema
from wingledger.sources.filesystem import Folder

_log = logging.getLogger(__name__)

_LAYOUT, _REDOES = "_layout.json", "_redoes.json"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SEPARATOR = "\x1f"
_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)


class MicroBatch(NamedTuple):
    """Identifies a micro-batch in run folder names. Only the first batch after a query starts ``may_be_replay``."""

    stream: str
    number: int
    may_be_replay: bool = True


def generate_pending_run_name() -> str:
    """Return a unique name for an unpublished run, hidden from readers."""
    return f"_drafts/{uuid4().hex}"


def generate_run_name(suffix: str = "") -> str:
    """Return a name for a published run, based on the current UTC time. Names sort chronologically."""
    return f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}{suffix}"


class Table:
    """A table made of the runs under ``path``. Partitions are specified by their values, or by a prefix of them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._last_read: tuple[tuple, DataFrame] | None = None

    @staticmethod
    def open(spark: SparkSession, path: str) -> "Table":
        """Open an existing table, including any columns added by later runs."""
        root = Folder(spark, path)
        if not root.has(_LAYOUT):
            raise FileNotFoundError(f"there is no table at {path}")
        metadata = json.loads(root.read(_LAYOUT))
        table_cls = Snapshot if metadata["snapshot"] else Table
        table = table_cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
        )
        table.widen()
        return table

    def create(self) -> None:
        """Create the table's folder and metadata file if they do not exist."""
        if not self._root.has(_LAYOUT):
            metadata = dict(
                schema=self.schema.jsonValue(), partition_by=self.partition_by
            )
            self._root.write_new(
                _LAYOUT,
                json.dumps({**metadata, "snapshot": isinstance(self, Snapshot)}),
            )

    def widen(self, **columns: DataType) -> None:
        """Merge the stored files' columns and ``columns`` into the schema. Missing columns read as null."""
        if next(
            self._root.glob("run=*/" + "*/" * len(self.partition_by) + "part-*"), None
        ):
            stored_schema = (
                self.spark.read.parquet(self.path, mergeSchema=True).drop("run").schema
            )
            columns = {field.name: field.dataType for field in stored_schema} | columns
        new_fields = [
            StructField(name, dtype)
            for name, dtype in columns.items()
            if name not in self.schema.names
        ]
        self.schema = StructType([*self.schema, *new_fields])

    def newest_run(self) -> str | None:
        """Return the latest published run's folder, relative to ``path``."""
        return next(self._root.glob("run=*"), None)

    def read(self, **filters: Collection) -> DataFrame:
        """Read the current rows, optionally filtered by column values, as in ``read(batch_id=["20220802"])``."""
        cache_key = (self.newest_run(), self.schema)
        cache_entry = self._last_read
        if cache_entry is None or cache_entry[0] != cache_key:
            scan_df = self._scan(cache_key[0], self.schema, "parquet")
            cache_entry = self._last_read = cache_key, self._select(
                scan_df, self.schema.names
            )
        rows = cache_entry[1]
        for column, values in filters.items():
            rows = rows.filter(F.col(column).isin(*values))
        return rows

    def read_run(self, run: str) -> DataFrame:
        """Read the rows written by a single run, published or not."""
        return self._select(
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{run}"),
            self.schema.names,
        )

    def files(self) -> DataFrame:
        """List each current data file's partition, ``path`` and ``length`` in bytes, using the file listing."""
        schema = StructType(
            [*_BINARY_FILE_SCHEMA, *(self.schema[name] for name in self.partition_by)]
        )
        files_df = self._scan(
            None if self.read().isEmpty() else self.newest_run(), schema, "binaryFile"
        )
        return self._select(files_df, [*self.partition_by, "path", "length"])

    def is_in(self, partitions: Iterable[Sequence]) -> Column:
        """Return a predicate matching rows in any of the given fully specified partitions."""
        return self._key(len(self.partition_by)).isin(
            [_key(partition) for partition in partitions]
        )

    def partitions_of(self, run: str) -> list[tuple[str, ...]]:
        """List the partitions a run wrote to. Null values are returned as empty strings."""
        folders = self._root.glob(
            "/".join([run, *(f"{column}=*" for column in self.partition_by)])
        )
        specs = (
            [part.partition("=")[2] for part in folder.removeprefix(run).split("/")[1:]]
            for folder in folders
        )
        return [
            tuple(
                "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
                for value in spec
            )
            for spec in specs
        ]

    def append(self, rows: DataFrame, step: MicroBatch | None = None) -> str:
        """Append rows and return the run name. A replayed micro-batch writes nothing and returns its original run."""
        return self._run_of(step) or self.publish(self.write(rows), step=step)

    def replace(
        self, rows: DataFrame, step: MicroBatch | None = None, **filters: Collection
    ) -> str:
        """Like ``append``, but overwrite rows matching ``filters`` on the leading partition columns (default: all)."""
        overwritten = list(
            product(*(filters[column] for column in self.partition_by[: len(filters)]))
        )
        return self._run_of(step) or self.publish(self.write(rows), overwritten, step)

    def replace_present(self, rows: DataFrame) -> str:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        pending_run = self.write(rows)
        return self.publish(pending_run, self.partitions_of(pending_run))

    def drop(self, **filters: Collection) -> None:
        """Drop the matching partitions. Equivalent to ``replace`` with no rows."""
        self.publish(
            generate_pending_run_name(),
            list(
                product(
                    *(filters[column] for column in self.partition_by[: len(filters)])
                )
            ),
        )

    def write(self, rows: DataFrame) -> str:
        """Write rows to a pending run, which is hidden from readers until it is published."""
        pending_run = generate_pending_run_name()
        conform_to_schema(rows, self.schema).write.partitionBy(
            *self.partition_by
        ).parquet(f"{self.path}/{pending_run}")
        return pending_run

    def publish(
        self,
        pending_run: str,
        overwritten: Sequence[Sequence] | None = None,
        step: MicroBatch | None = None,
    ) -> str:
        """Publish a pending run as the latest, superseding earlier runs in the ``overwritten`` partitions."""
        self.create()
        if overwritten is not None:
            self._root.write_new(
                f"{pending_run}/{_REDOES}", json.dumps(overwritten, default=str)
            )
        run = generate_run_name(_format_batch_suffix(step))
        self._root.rename(pending_run, run)
        _log.info("wrote %s/%s", self.path, run)
        return run

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def _run_of(self, step: MicroBatch | None) -> str | None:
        return (
            next(self._root.glob(f"run=*{_format_batch_suffix(step)}"), None)
            if step and step.may_be_replay
            else None
        )

    def _scan(
        self, latest_run: str | None, schema: StructType, file_format: str
    ) -> DataFrame:
        if latest_run is None:
            return self.spark.read.schema(schema).parquet()
        paths, overwrites_by_depth = [self.path], {}
        for manifest_path in self._root.glob(f"run=*/{_REDOES}"):
            run = manifest_path.partition("/")[0]
            partitions = (
                json.loads(self._root.read(manifest_path)) if run <= latest_run else []
            )
            if [] in partitions:
                paths = [
                    f"{self.path}/{name}"
                    for name in takewhile(run.__le__, self._root.glob("run=*"))
                ]
                break
            for partition in partitions:
                overwrites_by_depth.setdefault(len(partition), {}).setdefault(
                    _key(partition), run
                )
        reader = self.spark.read.schema(
            StructType([*schema, StructField("run", STRING)])
        )
        run = F.concat(F.lit("run="), "run")
        rows = (
            reader.option("basePath", self.path)
            .load(paths, file_format)
            .filter(run <= latest_run)
        )
        for depth, run_by_partition in overwrites_by_depth.items():
            last_overwrite = F.from_json(
                F.lit(json.dumps(run_by_partition)), "map<string, string>"
            )[self._key(depth)]
            rows = rows.filter(last_overwrite.isNull() | (run >= last_overwrite))
        return rows

    def _key(self, depth: int) -> Column:
        values = (
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in self.partition_by[:depth]
        )
        return F.concat_ws(_SEPARATOR, *values)

    def _select(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select ``columns``, restoring empty strings in string partition columns.

        Partition paths cannot distinguish an empty string from null, and string partition values are never null.
        """
        string_columns = [
            name for name in self.partition_by if self.schema[name].dataType == STRING
        ]
        return (rows.fillna("", string_columns) if string_columns else rows).select(
            *columns
        )


class Snapshot(Table):
    """A table that every run fully overwrites, so any Parquet reader only needs the latest run's folder."""

    def location(self) -> str:
        """Return the current snapshot's path. Raise ``FileNotFoundError`` if no run has been published."""
        run = self.newest_run()
        if run is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return f"{self.path}/{run}"

    def publish(
        self,
        pending_run: str,
        overwritten: Sequence[Sequence] | None = None,
        step: MicroBatch | None = None,
    ) -> str:
        if overwritten != [()]:
            raise ValueError(f"{self.path} can only be replaced as a whole")
        return super().publish(pending_run, overwritten, step)


def _key(partition: Sequence) -> str:
    return _SEPARATOR.join("" if value is None else str(value) for value in partition)


def _format_batch_suffix(step: MicroBatch | None) -> str:
    return f"_{step.stream}_{step.number}" if step else ""
