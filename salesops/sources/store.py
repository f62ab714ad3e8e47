"""The state store: the tables written by jobs, and each job's last-run time.

A run writes the new version of its tables to new directories, then writes one commit marker that
references them. Its tables and its last-run time are therefore committed atomically::

    <state>/<table>/run=<id>/     data files written by one run
    <state>/_markers/<n>.json     active directories and last-run times; only the latest is used

A table that no job has written is read from the source, which is read-only. Large tables are
partitioned, for example by business day, and a run overwrites only the partitions it affects.
`jobs.intake.take_in_source` merges later source changes into the rewritten data.
"""

import json
import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict
from datetime import date, datetime
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesops.functions.text import is_in_sql
from salesops.operators.sieve import prefilter_by_keys
from salesops.operators.sizes import should_prefilter, prune_by_keys
from salesops.sources.files import SharedPath
from salesops.sources.readers import FolderSource, Reader
from salesops.sources.scratch import materialize
from salesops.sources.tables import Table

logger = logging.getLogger(__name__)

# A run that would leave a table with more partitions than this rewrites the full table instead.
MOST_PARTS = 4096

# IDs and timestamps quickly overflow the small dictionary page and fall back to delta encoding.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": str(128 * 1024),
}

PartitionValues = Sequence[int | str | date | None] | None
"""Values of a table's `part_column`. None selects the whole table."""


class LastRun(NamedTuple):
    """Metadata about a job's latest completed run."""

    time: datetime | None = None
    previous_time: datetime | None = None
    batch_id: int = -1
    rows_written: Mapping[str, int] = {}


class PendingWrite(NamedTuple):
    """An asynchronous write to one run directory."""

    table: Table
    folder: str
    schema: str
    is_appended: bool
    parts: PartitionValues
    written: Future

    def rows(self) -> DataFrame:
        """Wait for the write and read the changed rows back from storage."""
        return self.written.result()[0]

    def count(self) -> int:
        """Wait for the write and return the number of changed rows."""
        return self.figure("row_count")

    def figure(self, name: str) -> Any:
        """Wait for the write and return the observed metric `name`."""
        return self.written.result()[1][name]


def build_partition_predicate(table: Table, parts: PartitionValues) -> str:
    """Return a SQL predicate that matches rows in the given partitions."""
    return "true" if parts is None else is_in_sql(table.part_column, parts)


class Store(Reader):
    """The source tables with job changes applied, plus the tables that jobs have created.

    Tables are read from `source` unless `other_sources` maps them to another reader. Threads may
    share a store to run jobs that write different tables. If runs in two processes overlap, the
    later commit fails because its marker already exists, and none of its writes take effect.
    """

    def __init__(
        self,
        source: FolderSource,
        folder: str,
        other_sources: Mapping[Table, Reader] | None = None,
    ):
        self.source = source
        self.spark = source.spark
        self.folder = str(folder).rstrip("/")
        self._other_sources = dict(other_sources or {})
        self._lock = threading.Lock()
        self._number = 0
        self._state: dict[str, Any] = {"tables": {}, "jobs": {}}
        self._load_marker()

    def read(
        self, table: Table, pending_writes: Sequence[PendingWrite] = ()
    ) -> DataFrame:
        """Return the table's current rows, with any uncommitted `pending_writes` applied."""
        entry = self._entry(table, pending_writes)
        if entry is None:
            return self.original(table)
        if table.source_name and not entry["folders"]:
            base_df = self.original(table)
        else:
            base_df = self.scan(table, entry["schema"], entry["folders"])
        if not entry["parts"]:
            return base_df
        parts_by_folder = defaultdict(list)
        for part, folder in entry["parts"]:
            parts_by_folder[folder].append(part)
        predicates = (
            f"run = '{name}' AND {build_partition_predicate(table, parts)}"
            for name, parts in parts_by_folder.items()
        )
        rewritten_df = self.scan(
            table, entry["schema"], list(parts_by_folder), " OR ".join(predicates)
        )
        base_df = base_df.where(
            f"NOT {build_partition_predicate(table, [part for part, _ in entry['parts']])}"
        )
        return base_df.unionByName(rewritten_df)

    def original(self, table: Table) -> DataFrame:
        """Read the table directly from its source, ignoring job writes."""
        if not table.source_name:
            raise LookupError(f"No job has written {table.name} to {self.folder}")
        return self._other_sources.get(table, self.source).read(table)

    def scan(
        self, table: Table, schema: str, folders: list[str], where: str = "true"
    ) -> DataFrame:
        """Read the rows that satisfy `where` from the given run directories of a table."""
        base_path = f"{self.folder}/{table.name}"
        reader = self.spark.read.option("basePath", base_path)
        reader = reader if table.file_format == "text" else reader.schema(schema)
        df = reader.load(
            [f"{base_path}/run={name}" for name in folders], table.file_format
        )
        # Without any data files, Spark has no paths to infer the partition columns from.
        if missing_columns := [
            name for name in ("run", *table.partition_by) if name not in df.columns
        ]:
            df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
        return df.where(where).drop("run")

    def has(self, table: Table) -> bool:
        """Return whether any run has committed a write to the table."""
        return table.name in self._state["tables"]

    def parts_of(self, table: Table, df: DataFrame) -> PartitionValues:
        """Return the partitions to rewrite to update the rows in `df`; None means all of them."""
        affected_parts = [
            row[0]
            for row in df.select(table.part_column).distinct().head(MOST_PARTS + 1)
        ]
        existing_parts = self._state["tables"].get(table.name, {}).get("parts", ())
        return (
            affected_parts
            if len(
                {
                    *map(_serialize_partition_value, affected_parts),
                    *dict(existing_parts),
                }
            )
            <= MOST_PARTS
            else None
        )

    def unseen(self, df: DataFrame, log_table: Table, where: str = "true") -> DataFrame:
        """Anti-join `df` by key against the rows of `log_table` that satisfy `where`."""
        if not self.has(log_table):
            return df
        logged_df = prune_by_keys(self.read(log_table).where(where), df, log_table.key)
        return df.join(logged_df, list(log_table.key), "left_anti")

    def last_run(self, job: str) -> LastRun:
        record = LastRun(**self._state["jobs"].get(job, {}))
        time, previous_time = (
            iso_time and datetime.fromisoformat(iso_time) for iso_time in record[:2]
        )
        return record._replace(time=time, previous_time=previous_time)

    def first_run_time(self) -> datetime | None:
        """Return the time of the first run that wrote data. The source was current until then."""
        iso_time = self._state.get("first_run_time")
        return iso_time and datetime.fromisoformat(iso_time)

    def has_run(self, job: str, now: datetime) -> bool:
        """Return whether the job has completed a run for `now` or a later time."""
        last_run_time = self.last_run(job).time
        return last_run_time is not None and last_run_time >= now

    def set_last_run(self, job: str, now: datetime) -> None:
        """Set the job's last-run time, the watermark that its next run reads from."""
        with self.run(job, now):
            pass

    @contextmanager
    def run(
        self, job: str, now: datetime | None = None, batch_id: int = -1
    ) -> Iterator["Run"]:
        """Collect the writes of one job run and commit them if the block exits without an error.

        `now` becomes the job's last-run time. If it is omitted, the stored times are unchanged.
        """
        with self._lock:
            self._load_marker()
            run_name = f"{job}-{self._number}"
        with ThreadPoolExecutor() as pool:
            run = Run(self, run_name, pool)
            yield run
        rows_written: Counter[str] = Counter()
        for write in run.writes:
            rows_written[write.table.name] += write.count()
        with self._lock:
            state = deepcopy(self._state)
            for table in {write.table for write in run.writes}:
                state["tables"][table.name] = self._entry(table, run.writes)
            record = state["jobs"].setdefault(job, {})
            record["batch_id"] = batch_id
            if run.writes:
                record["rows_written"] = dict(rows_written)
            if now is not None and run.writes:
                state.setdefault("first_run_time", now.isoformat())
            if now is not None and now.isoformat() != record.get("time"):
                record.update(time=now.isoformat(), previous_time=record.get("time"))
            self._marker(f"{self._number + 1:012d}.json").create_text(json.dumps(state))
            self._number, self._state = self._number + 1, state
        if run.writes:
            logger.info("%s wrote %s", job, dict(rows_written))

    def written_tables(self) -> dict[str, Table]:
        """Return all tables that runs have written to, keyed by name."""
        return {
            name: _deserialize_table(entry["table"])
            for name, entry in self._state["tables"].items()
        }

    def folders_in_use(self) -> list[str]:
        """Return the run directories that the current state references. Others can be deleted."""
        return [
            f"{self.folder}/{name}/run={folder}"
            for name, entry in self._state["tables"].items()
            for folder in sorted({*entry["folders"], *dict(entry["parts"]).values()})
        ]

    def _entry(
        self, table: Table, writes: Sequence[PendingWrite]
    ) -> dict[str, Any] | None:
        """Return the table's manifest entry after applying `writes`.

        `parts` maps rewritten partitions to their directories; `folders` holds the other rows.
        """
        entry = self._state["tables"].get(table.name)
        for write in writes:
            if write.table != table:
                continue
            write.written.result()
            folders, parts = (
                (entry["folders"], dict(entry["parts"])) if entry else ([], {})
            )
            if write.is_appended:
                folders = [*folders, write.folder]
            elif write.parts is None:
                folders, parts = [write.folder], {}
            else:
                parts |= dict.fromkeys(
                    map(_serialize_partition_value, write.parts), write.folder
                )
            entry = {"folders": folders, "parts": list(parts.items())}
            entry |= {"table": asdict(table), "schema": write.schema}
        return entry

    def _marker(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_markers/{name}")

    def _load_marker(self) -> None:
        latest_marker = self._marker("*.json").last_match()
        if (
            latest_marker
            and (version := int(latest_marker.removesuffix(".json"))) > self._number
        ):
            self._number, self._state = version, json.loads(
                self._marker(latest_marker).read_text()
            )


class Run(Reader):
    """The writes of one job run. Writes start immediately and execute concurrently."""

    def __init__(self, store: Store, name: str, pool: ThreadPoolExecutor):
        self.store = store
        self.spark = store.spark
        self.writes: list[PendingWrite] = []
        self._pool = pool
        self._name = name

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this run's uncommitted writes."""
        return self.store.read(table, self.writes)

    def next_label(self) -> str:
        """Return a label for the next write that is distinct from those of all committed writes."""
        return f"{self._name}-{len(self.writes)}"

    def append(self, table: Table, df: DataFrame, **metrics: str) -> PendingWrite:
        """Append `df` to a log table and compute the named SQL aggregates in the same pass."""
        return self._write(table, df, metrics, is_appended=True)

    def replace(
        self, table: Table, df: DataFrame, parts: PartitionValues = None, **metrics: str
    ) -> PendingWrite:
        """Overwrite the whole table, or only the partitions in `parts`, with `df`.

        If `df` has an `is_changed` column, the write reports only the rows where it is true.
        """
        return self._write(
            table, _cluster_by_partition(table, df, parts), metrics, parts=parts
        )

    def revise(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        key_dfs: Sequence[DataFrame],
        parts: PartitionValues = None,
    ) -> PendingWrite:
        """Rewrite the partitions in `parts`, applying `transform` to the rows matching `key_dfs`.

        `transform` must return every input row with an `is_changed` flag, and must not modify rows
        that match none of `key_dfs`. With prefiltering, most of those skip it and are copied as is.
        """
        existing_df = self.read(table).where(build_partition_predicate(table, parts))
        if not should_prefilter(existing_df):
            return self.replace(table, transform(existing_df), parts)
        candidates_df, unmatched_df = prefilter_by_keys(existing_df, *key_dfs)
        updated_df = transform(candidates_df)
        if table.part_column:
            updated_df = updated_df.sortWithinPartitions(table.part_column)
        return self._write(
            table, updated_df.unionByName(unmatched_df, True), {}, parts=parts
        )

    def amend(
        self, table: Table, upserts_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> PendingWrite:
        """Upsert `upserts_df` (one complete row per key) and delete the keys in `deletes_df`."""
        key_columns, parts = list(table.key), None
        table_exists = table.source_name or self.store.has(table)
        existing_df = self.read(table) if table_exists else upserts_df.where("false")
        upserts_df = (
            materialize(upserts_df)
            if table.part_column or should_prefilter(existing_df)
            else upserts_df
        )
        affected_keys_df = upserts_df.select(*key_columns)
        if deletes_df is not None:
            affected_keys_df = affected_keys_df.union(deletes_df.select(*key_columns))
        candidates_df, unmatched_df = prefilter_by_keys(existing_df, affected_keys_df)
        if table.part_column:
            affected_df = candidates_df.join(
                affected_keys_df, key_columns, "left_semi"
            ).unionByName(upserts_df, True)
            parts = self.store.parts_of(table, affected_df)
        retained_df = candidates_df.where(build_partition_predicate(table, parts)).join(
            affected_keys_df, key_columns, "left_anti"
        )
        changed_df = upserts_df.withColumn("is_changed", lit(True))
        clustered_df = _cluster_by_partition(
            table, changed_df.unionByName(retained_df, allowMissingColumns=True), parts
        )
        passthrough_df = unmatched_df.where(build_partition_predicate(table, parts))
        return self._write(
            table, clustered_df.unionByName(passthrough_df, True), {}, parts=parts
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        metrics: Mapping[str, str],
        is_appended: bool = False,
        parts: PartitionValues = None,
    ) -> PendingWrite:
        folder = f"r{uuid4().hex}"
        changed_predicate = "is_changed" if "is_changed" in df.columns else "true"

        def save() -> tuple[DataFrame, dict[str, int]]:
            observation = Observation()
            metric_exprs = {"row_count": f"count_if({changed_predicate})", **metrics}
            metric_columns = (
                F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()
            )
            path = f"{self.store.folder}/{table.name}/run={folder}"
            options = _PARQUET_OPTIONS if table.file_format == "parquet" else {}
            writer = df.observe(observation, *metric_columns).write.options(**options)
            writer.save(path, table.file_format, partitionBy=list(table.partition_by))
            changed_df = self.store.scan(
                table, df.schema.toDDL(), [folder], changed_predicate
            )
            return changed_df.drop("is_changed"), observation.get

        future = self._pool.submit(inheritable_thread_target(self.spark)(save))
        schema = table.schema or df.drop("is_changed").schema.toDDL()
        write = PendingWrite(table, folder, schema, is_appended, parts, future)
        self.writes.append(write)
        return write


def _cluster_by_partition(
    table: Table, df: DataFrame, parts: PartitionValues
) -> DataFrame:
    """Cluster rows by `part_column` so that scans can use file statistics for data skipping."""
    if table.part_column and (parts is None or len(parts) > 1):
        return df.hint("rebalance", table.part_column).sortWithinPartitions(
            table.part_column
        )
    return df


def _deserialize_table(fields: dict[str, Any]) -> Table:
    tuple_fields = {
        name: tuple(fields[name]) for name in ("key", "partition_by", "stamp")
    }
    return Table(**fields | tuple_fields)


def _serialize_partition_value(part: int | str | date | None) -> int | str | None:
    return part.isoformat() if isinstance(part, date) else part
