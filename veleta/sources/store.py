"""Parquet tables with atomic commits.

Every write goes to a new directory, ``<table>/write=<name>``, and becomes visible only once the
manifest ``<table>/_published/<name>`` exists. Failed writes are therefore never visible, readers
get snapshot isolation, and a table can be rewritten from itself. Files are never overwritten or
deleted. Each table supports a single writer and any number of concurrent readers.

The manifest of a date-partitioned table also maps each date to the commits that contain it, so
individual partitions can be read or rewritten without listing the others.
"""

import copy
import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veleta.functions.aggregates import last_row
from veleta.schemas import EVENT_DATE, build_schema
from veleta.session import create_empty_df, create_shared_dir
from veleta.sources.datasets import nan_to_null
from veleta.sources.folders import Folder

# After this many upserts, the next one compacts the table to keep reads cheap.
MAX_PENDING_UPSERTS = 16
# Dates are identified by their partition value: an ISO date, or this value for null dates.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    ``schema`` is the initial schema; writes may add columns. ``key`` is the primary key used for
    upserts. If ``dated_by`` is set, the table is partitioned by the UTC date of that timestamp
    column and reads include the partition column ``event_date``.
    """

    name: str
    schema: StructType = field(default_factory=StructType, compare=False)
    key: tuple[str, ...] = ()
    dated_by: str | None = None


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    run: str

    @property
    def name(self) -> str:
        return "-".join(self)


class Store:
    """Manages the tables under a root directory on any file system that Spark can write to.

    A write may have a ``run`` label. Repeating a labelled write is a no-op, so an interrupted job
    can be restarted safely.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_shared_dir(spark, "store")
        self._remembered: dict[str, list[_Commit]] | None = None

    def for_sole_writer(self) -> "Store":
        """Return a view for streaming that lists a table's commits once and then caches its own."""
        view = copy.copy(self)
        view._remembered = {}
        return view

    def read(
        self, table: Table, run: str | None = None, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to rows written by ``run`` or to the given ``dates``.

        A table with no commits reads as empty.
        """
        commits = self._writes(table)
        selected = (
            [c for c in commits if c.run == run]
            if run
            else _get_active_commits(commits)
        )
        return self._rows(table, self._schema(table, commits), selected, dates)

    def read_before(self, table: Table, run: str) -> DataFrame:
        """Read the table as it was before ``run`` wrote to it."""
        commits = list(takewhile(lambda commit: commit.run != run, self._writes(table)))
        return self._rows(
            table, self._schema(table, commits), _get_active_commits(commits)
        )

    def read_latest(self, table: Table) -> DataFrame:
        """Read the rows written by the table's latest commit."""
        commits = self._writes(table)
        return self._rows(table, self._schema(table, commits), commits[-1:])

    def writes_per_date(self, table: Table) -> dict[str, int]:
        """Return the number of commits that hold rows for each date partition."""
        return {
            day: len(names)
            for day, names in self._holders(table, self._writes(table)).items()
        }

    def runs(self, table: Table) -> set[str]:
        """Return the run labels of the table's commits."""
        return {commit.run for commit in self._writes(table) if commit.run}

    def is_written(self, table: Table) -> bool:
        """Return whether the table has any commits."""
        return bool(self._writes(table))

    def adopt(self, table: Table, path: str) -> None:
        """Initialize the table as a shallow clone of the Parquet data at ``path``.

        The files are read in place and never modified, so they must not be moved or deleted.
        """
        self._publish(
            table,
            _build_next_commit(self._writes(table), "adopt"),
            table.schema,
            path=path,
        )

    def replace(self, table: Table, rows: DataFrame, run: str | None = None) -> None:
        """Overwrite the table with ``rows``, even if ``rows`` is empty."""
        if commit := self._write(table, rows, "replace", run):
            self._publish(table, commit, rows.schema)

    def replace_unless_empty(
        self, table: Table, rows: DataFrame, run: str | None = None
    ) -> int:
        """Overwrite the table unless ``rows`` is empty, and return the number of rows written."""
        return self._write_unless_empty(table, rows, "replace", run)

    def append(self, table: Table, rows: DataFrame, run: str | None = None) -> int:
        """Append ``rows`` and return the number of rows written."""
        return self._write_unless_empty(table, rows, "append", run)

    def replace_dates(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the date partitions found in ``rows`` and return the number of rows written."""
        if not table.dated_by or table.key:
            raise ValueError(f"Table {table.name} is not kept by date alone")
        return self._write_unless_empty(table, rows, "dates", None)

    def append_compacting(
        self, table: Table, rows: DataFrame, dates: Collection[str]
    ) -> int:
        """Append ``rows`` and compact the partitions for ``dates`` in the same commit."""
        commits = self._writes(table)
        managed_commits = [
            commit for commit in _get_active_commits(commits) if commit.kind != "adopt"
        ]
        existing_df = self._rows(
            table, self._schema(table, commits), managed_commits, dates
        ).drop(EVENT_DATE)
        combined_df = existing_df.unionByName(rows, allowMissingColumns=True)
        return (
            self._write_unless_empty(table, combined_df, "dates", None, dates)
            - existing_df.count()
        )

    def upsert(self, table: Table, rows: DataFrame, run: str | None = None) -> int:
        """Upsert ``rows`` and return the number of rows written. Keys must be unique and non-null.

        Only these rows are written; they are merged with the existing rows on read.
        """
        if not table.key:
            raise ValueError(f"Table {table.name} has no key to upsert on")
        row_count = self._write_unless_empty(table, rows, "upsert", run)
        if (
            sum(c.kind == "upsert" for c in _get_active_commits(self._writes(table)))
            > MAX_PENDING_UPSERTS
        ):
            self.consolidate(table)
        return row_count

    def consolidate(self, table: Table) -> None:
        """Compact the table by rewriting its current contents as a single commit."""
        self.replace(table, self.read(table))

    def obsolete_folders(self, table: Table) -> list[str]:
        """List directories of superseded, failed or empty writes for a retention job to expire."""
        commits = self._writes(table)
        referenced = {
            name for names in self._holders(table, commits).values() for name in names
        }
        live_commits = [
            c
            for c in _get_active_commits(commits)
            if c.name in referenced or not referenced or c.kind == "upsert"
        ]
        live_dirs = {f"write={commit.name}" for commit in live_commits}
        in_progress_prefix = f"write={len(commits):010d}"
        names = Folder(self.spark, f"{self.root}/{table.name}").names()
        obsolete_dirs = [
            n for n in names if "write=" < n < in_progress_prefix and n not in live_dirs
        ]
        return [f"{self.root}/{table.name}/{name}" for name in obsolete_dirs]

    def _write_unless_empty(
        self,
        table: Table,
        rows: DataFrame,
        kind: str,
        run: str | None,
        replaced_dates: Collection[str] | None = None,
    ) -> int:
        """Commit ``rows`` if non-empty, counting from the written files to avoid recomputation."""
        commit = self._write(table, rows, kind, run)
        if not commit:
            return 0
        row_count = (
            self.spark.read.schema(rows.schema)
            .parquet(self._folder(table, commit))
            .count()
        )
        if row_count:
            base_commits = [] if kind == "replace" else self._writes(table)
            self._publish(
                table,
                commit,
                build_schema(self._schema(table, base_commits), rows.schema),
                replaced_dates,
            )
        return row_count

    def _write(
        self, table: Table, rows: DataFrame, kind: str, run: str | None
    ) -> _Commit | None:
        """Stage the data files for a new commit, or return None if ``run`` is already committed."""
        commits = self._writes(table)
        if run and any(commit.run == run for commit in commits):
            return None
        commit = _build_next_commit(commits, kind, run)
        if table.dated_by:
            # Rebalance to coalesce small partitions into few files and split skewed ones across tasks.
            writer = _with_event_date(table, rows).hint("rebalance", EVENT_DATE).write
            writer.partitionBy(EVENT_DATE).parquet(self._folder(table, commit))
        else:
            rows.write.parquet(self._folder(table, commit))
        return commit

    def _publish(
        self,
        table: Table,
        commit: _Commit,
        schema: StructType,
        replaced_dates: Collection[str] | None = None,
        **metadata: object,
    ) -> None:
        """Write the manifest. A "dates" commit overwrites ``replaced_dates``, by default its own."""
        commits = self._writes(table)
        if table.dated_by:
            commit_dates = self._dates_of(table, commit)
            commits_by_date = self._holders(
                table, _get_active_commits([*commits, commit])[:-1]
            )
            if commit.kind == "dates":
                commits_by_date |= dict.fromkeys(
                    commit_dates if replaced_dates is None else replaced_dates, []
                )
            metadata["dates"] = commits_by_date | {
                day: [*commits_by_date.get(day, []), commit.name]
                for day in commit_dates
            }
        data_schema = StructType(
            [c for c in schema if not (table.dated_by and c.name == EVENT_DATE)]
        )
        manifest = json.dumps({"schema": data_schema.jsonValue(), **metadata})
        self._notes(table).create_text(commit.name, manifest)
        commits.append(commit)

    def _dates_of(self, table: Table, commit: _Commit) -> list[str]:
        names = Folder(self.spark, self._folder(table, commit)).names()
        return [
            name.split("=")[1] for name in names if name.startswith(f"{EVENT_DATE}=")
        ]

    def _holders(self, table: Table, commits: list[_Commit]) -> dict[str, list[str]]:
        """Map each date to the commits that contain its rows, as of the last of ``commits``."""
        if not (table.dated_by and commits):
            return {}
        commits_by_date = self._note(table, commits[-1]).get("dates")
        if commits_by_date is None:
            # Version 0.1 manifests lack this mapping, so rebuild it from the partition directories.
            commits_by_date = {}
            for commit in _get_active_commits(commits):
                for day in self._dates_of(table, commit):
                    commits_by_date.setdefault(day, []).append(commit.name)
        return commits_by_date

    def _rows(
        self,
        table: Table,
        schema: StructType,
        commits: list[_Commit],
        dates: Collection[str] | None = None,
    ) -> DataFrame:
        base_commits = [
            commit for commit in commits if commit.kind not in ("adopt", "upsert")
        ]
        commit_paths = {
            commit.name: self._folder(table, commit) for commit in base_commits
        }
        paths = list(commit_paths.values())
        if dates is not None or any(commit.kind == "dates" for commit in commits[1:]):
            commits_by_date = self._holders(table, commits)
            paths = [
                f"{commit_paths[name]}/{EVENT_DATE}={day}"
                for day in (commits_by_date if dates is None else dates)
                for name in commits_by_date.get(day, [])
                if name in commit_paths
            ]
        df = self._scan(table, schema, paths).drop("write")
        if commits and commits[0].kind == "adopt":
            external_df = self.spark.read.schema(schema).parquet(
                self._note(table, commits[0])["path"]
            )
            df = df.unionByName(_with_event_date(table, nan_to_null(external_df)))
        if upsert_paths := [
            self._folder(table, c) for c in commits if c.kind == "upsert"
        ]:
            df = _apply_upserts(
                df,
                self._scan(table, schema, upsert_paths),
                table.key,
                len(upsert_paths),
            )
        return (
            df
            if dates is None
            else df.filter(format_date_partition(F.col(EVENT_DATE)).isin(*dates))
        )

    def _scan(self, table: Table, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return _with_event_date(table, create_empty_df(self.spark, schema))
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        df = reader.parquet(*paths)
        if table.dated_by and EVENT_DATE in df.columns:
            return df.withColumn(EVENT_DATE, F.col(EVENT_DATE).cast("date"))
        return _with_event_date(table, df)

    def _schema(self, table: Table, commits: list[_Commit]) -> StructType:
        if not commits:
            return table.schema
        return build_schema(
            table.schema, StructType.fromJson(self._note(table, commits[-1])["schema"])
        )

    def _folder(self, table: Table, commit: _Commit) -> str:
        return f"{self.root}/{table.name}/write={commit.name}"

    def _notes(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self.root}/{table.name}/_published")

    def _writes(self, table: Table) -> list[_Commit]:
        cache = {} if self._remembered is None else self._remembered
        if table.name not in cache:
            cache[table.name] = [
                _Commit(*name.split("-", 3)) for name in self._notes(table).names()
            ]
        return cache[table.name]

    def _note(self, table: Table, commit: _Commit) -> dict:
        return json.loads(self._notes(table).read_text(commit.name))


def format_date_partition(timestamp: Column) -> Column:
    """Return the date partition value for ``timestamp``."""
    return F.coalesce(timestamp.cast("date").cast("string"), F.lit(NULL_DATE_PARTITION))


def _build_next_commit(
    commits: list[_Commit], kind: str, run: str | None = None
) -> _Commit:
    if run is not None and not re.fullmatch(r"[\w.-]+", run, re.ASCII):
        raise ValueError(
            f"A run label takes letters, digits, '_', '.' and '-', got {run!r}"
        )
    return _Commit(f"{len(commits):010d}", kind, uuid.uuid4().hex[:12], run or "")


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that make up the current table: the last full overwrite and later ones."""
    overwrite_indices = [
        i for i, commit in enumerate(commits) if commit.kind in ("replace", "adopt")
    ]
    return commits[max(overwrite_indices, default=0) :]


def _apply_upserts(
    rows: DataFrame, updates_df: DataFrame, key: tuple[str, ...], n_commits: int
) -> DataFrame:
    """Upsert the latest record for each key in ``updates_df`` into ``rows``."""
    unchanged_df = rows.join(updates_df, list(key), "left_anti")
    if n_commits > 1:
        latest_row = last_row(["write"], rows.columns).alias("row")
        updates_df = updates_df.groupBy(*key).agg(latest_row).select("row.*")
    return unchanged_df.select(rows.columns).union(updates_df.select(rows.columns))


def _with_event_date(table: Table, rows: DataFrame) -> DataFrame:
    if not table.dated_by:
        return rows
    return rows.withColumn(EVENT_DATE, F.col(table.dated_by).cast("date"))
