"""File-based tables that are modified only through named, atomic commits.

Each write goes to a new folder under ``data/NAME/`` and is committed when the next numbered marker under ``commits/``
references that folder. Each marker also lists the table's live folders, so readers need only the latest one.
Committed data is never overwritten or deleted:

* partial writes are never visible to readers;
* a write whose name is already committed is skipped, so every job can safely be rerun from the start;
* if two writes run concurrently, the second to finish fails and leaves the first one's result intact;
* an unreadable table raises an error and is left unchanged.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgrove.schemas import LONG
from tickgrove.sources.folders import Folder


class Segment(NamedTuple):
    """A folder of data files from one commit. Segments in the same ``group`` are compacted together."""

    group: str
    number: int
    path: str


class Commit(NamedTuple):
    number: int
    name: str
    path: str
    live: Sequence[Segment]


@dataclass(frozen=True)
class CommitLog:
    """A transaction log of named commits, independent of the data they contain."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether a write was ever started at this path."""
        return Folder(self.spark, f"{self.path}/data").exists()

    def version(self) -> int:
        """Return the commit count. Markers are contiguous, so exponential search finds the last without a listing."""
        markers, upper = self._markers(), 1
        while markers.has(_marker_file_name(upper)):
            upper *= 2
        if upper == 1 and set(Folder(self.spark, self.path).names()) - {
            "data",
            "commits",
        }:
            raise ValueError(
                f"{self.path} holds files that are not a table; it was left unchanged."
            )
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda number: not markers.has(_marker_file_name(number)),
            )
            - 1
        )

    def at(self, number: int) -> Commit:
        marker = json.loads(self._markers().read_text(_marker_file_name(number)))
        live = [
            Segment(group, commit_no, f"{self.path}/{folder}")
            for group, commit_no, folder in marker["live"]
        ]
        return Commit(number, marker["name"], f"{self.path}/{marker['folder']}", live)

    def last(self) -> Commit | None:
        return self.at(version) if (version := self.version()) else None

    def commits(self) -> list[Commit]:
        """Return the full commit history, oldest first."""
        return [self.at(number) for number in range(1, self.version() + 1)]

    def named(self, pattern: str) -> list[Commit]:
        """Return commits whose names match a glob pattern. A write's folder name holds its intended commit number."""
        attempts = set(
            Folder(self.spark, f"{self.path}/data").names_like(f"{pattern}/*-*")
        )
        markers = self._markers()
        numbers = sorted({int(attempt.partition("-")[0]) for attempt in attempts})
        commits = (
            self.at(number)
            for number in numbers
            if markers.has(_marker_file_name(number))
        )
        return [
            commit for commit in commits if commit.path.rpartition("/")[2] in attempts
        ]

    def has(self, name: str) -> bool:
        return bool(self.named(name))

    def commit(
        self, name: str, write: Callable[[Commit], Sequence[Segment] | None]
    ) -> Commit:
        """Call ``write`` to populate a new folder and commit it, unless ``name`` is already committed.

        ``write`` receives the pending commit with the current live segments and returns the new live segments, if any.
        """
        last = self.last()
        if last and (existing := self.named(name)):
            return existing[0]
        number = last.number + 1 if last else 1
        folder = f"data/{name}/{number}-{uuid.uuid4().hex}"
        commit = Commit(
            number, name, f"{self.path}/{folder}", last.live if last else []
        )
        commit = commit._replace(live=write(commit) or [])
        live = [
            segment._replace(path=segment.path.removeprefix(f"{self.path}/"))
            for segment in commit.live
        ]
        self._markers().publish(
            _marker_file_name(number),
            json.dumps({"name": name, "folder": folder, "live": live}),
        )
        return commit

    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/commits")


class _EmptyWriteError(Exception):
    """Raised to abort an empty write before it is committed."""


@dataclass(frozen=True)
class Table(CommitLog):
    """A table with a declared schema. Writes may omit the ``optional`` columns. A new table reads as empty.

    Files are sorted by ``order`` so that filters on those columns can skip row groups. Once a generation reaches
    ``compact_after`` segments, they are compacted into one segment of the next generation. This keeps both the number
    of live segments and write amplification low.
    """

    schema: StructType
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    optional: Sequence[str] = ()
    order: Sequence[str] = ()
    compact_after: int = 16

    def append(self, df: DataFrame, name: str) -> Commit:
        """Append ``df`` to the table. Idempotent per ``name``."""
        commit = self.commit(
            name, lambda commit: [*commit.live, *self._write(df, commit)]
        )
        self._compact_due(commit)
        return commit

    def append_any(self, df: DataFrame, name: str) -> bool:
        """Like `append`, but leave no files if ``df`` is empty. Return whether ``name`` is now committed."""
        return self.extend(lambda current_df: df, name)

    def extend(
        self, build_new_rows: Callable[[DataFrame], DataFrame], name: str
    ) -> bool:
        """Like `append_any`, for rows that depend on the table's contents. Fails if another write commits first."""

        def write(commit: Commit) -> list[Segment]:
            df = build_new_rows(self._rows(commit.live))
            # Avoid creating the table for an empty first write.
            if commit.number == 1 and df.isEmpty():
                raise _EmptyWriteError
            with Folder(self.spark, commit.path).made_unless_failed():
                new_segments = self._write(df, commit)
                if self._scan(
                    (segment.path for segment in new_segments), self.schema
                ).isEmpty():
                    raise _EmptyWriteError
            return [*commit.live, *new_segments]

        try:
            self._compact_due(self.commit(name, write))
        except _EmptyWriteError:
            return False
        return True

    def replace(self, df: DataFrame, name: str) -> Commit:
        """Overwrite the table with ``df``. Idempotent per ``name``. Readers see the previous rows until it commits."""
        return self.commit(name, lambda commit: self._write(df, commit))

    def segments(self) -> Sequence[Segment]:
        """Return the live segments, which hold the current rows."""
        return last.live if (last := self.last()) else []

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._rows(self.segments())

    def read_written(self, name_pattern: str) -> DataFrame:
        """Read the rows written by commits whose names match a glob pattern, even if they have since been replaced."""
        return self._scan(
            (commit.path for commit in self.named(name_pattern)), self.schema
        )

    def _rows(self, segments: Sequence[Segment]) -> DataFrame:
        return self._scan((segment.path for segment in segments), self.schema)

    def _write(
        self, df: DataFrame, commit: Commit, replaced: Sequence[Segment] = ()
    ) -> list[Segment]:
        self._save(self._conformed(df, self.schema), commit)
        generation = int(replaced[0].group) + 1 if replaced else 0
        return [Segment(str(generation), commit.number, commit.path)]

    def _due(self, commit: Commit) -> list[Segment]:
        return next(
            (
                group
                for group in _group_segments(commit.live)
                if len(group) >= self.compact_after
            ),
            [],
        )

    def _compact_due(self, commit: Commit) -> None:
        while self._due(commit) and commit.number == self.version():
            commit = self._compact(self._due)

    def _compact(self, select_segments: Callable[[Commit], list[Segment]]) -> Commit:
        def rewrite(commit: Commit) -> list[Segment]:
            selected = select_segments(commit)
            return [
                *(segment for segment in commit.live if segment not in selected),
                *self._write(self._rows(selected), commit, selected),
            ]

        return self.commit(f"compaction-{self.version()}", rewrite)

    def _conformed(self, df: DataFrame, schema: StructType) -> DataFrame:
        return df.selectExpr(
            *_cast_columns(schema, set(self.optional) - set(df.columns))
        )

    def _save(
        self, df: DataFrame, commit: Commit, partition_by: Sequence[str] = ()
    ) -> None:
        df = df.sortWithinPartitions(*partition_by, *self.order) if self.order else df
        df.write.options(**self.options).save(
            commit.path, self.format, partitionBy=list(partition_by)
        )

    def _scan(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        if not (paths := list(paths)):
            return create_empty_df(self.spark, schema)
        strict_options = {
            "ignoreCorruptFiles": "false",
            "ignoreMissingFiles": "false",
            "recursiveFileLookup": "true",
        }
        return self.spark.read.load(
            paths, self.format, schema, **self.options, **strict_options
        )


@dataclass(frozen=True, kw_only=True)
class MergeOnReadTable(Table):
    """A table that supports upserts. Each write stores only its own rows; ``merge`` resolves conflicts at read time.

    ``partition`` is a low-cardinality SQL expression over the key. Only partitions touched by multiple writes are
    merged; all others are plain scans. A partition that needs merging is compacted ``compact_after`` writes later, and
    untouched partitions are never rewritten. ``merge`` receives rows from multiple writes with their ``commit_no`` and
    must give the same result however they are grouped. Rows within a single write must not conflict.

    Rows are shuffled by partition to reduce the file count. With ``gather=False``, only compaction shuffles and each
    task writes the rows it already holds, which suits wide rows computed from narrow inputs.
    """

    merge: Callable[[DataFrame], DataFrame]
    partition: str = "0"
    gather: bool = True

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``keys`` is given, return only matching rows and prune all other partitions."""
        if keys is None:
            return super().read()
        partitions = set(
            keys.agg(F.collect_set(F.expr(f"string({self.partition})"))).first()[0]
        )
        return self._rows(
            [segment for segment in self.segments() if segment.group in partitions],
            keys,
        )

    def compact(self) -> None:
        """Compact all unmerged partitions immediately. Useful after processing a large backlog."""
        if _get_segments_to_merge(self.segments()):
            self._compact(lambda commit: _get_segments_to_merge(commit.live))

    def _rows(
        self, segments: Sequence[Segment], keys: DataFrame | None = None
    ) -> DataFrame:
        def scan(selected: Iterable[Segment]) -> DataFrame:
            df = self._scan(
                (segment.path for segment in selected), self._stored_schema()
            )
            return df if keys is None else df.join(keys, keys.columns, "left_semi")

        no_merge_df = scan(
            group[0] for group in _group_segments(segments) if len(group) == 1
        ).select(*self.schema.names)
        to_merge = _get_segments_to_merge(segments)
        return (
            no_merge_df.union(self.merge(scan(to_merge)).select(*self.schema.names))
            if to_merge
            else no_merge_df
        )

    def _write(
        self, df: DataFrame, commit: Commit, replaced: Sequence[Segment] = ()
    ) -> list[Segment]:
        df = self._conformed(
            df.withColumn("commit_no", F.lit(commit.number)), self._stored_schema()
        )
        df = df.withColumn("part", F.expr(self.partition))
        self._save(
            df.hint("rebalance", "part") if self.gather or replaced else df,
            commit,
            ["part"],
        )
        partition_dirs = Folder(self.spark, commit.path).names_like("part=*")
        return [
            Segment(name.removeprefix("part="), commit.number, f"{commit.path}/{name}")
            for name in partition_dirs
        ]

    def _due(self, commit: Commit) -> list[Segment]:
        unmerged_groups = _group_segments(_get_segments_to_merge(commit.live))
        return [
            segment
            for group in unmerged_groups
            if commit.number - group[1].number >= self.compact_after - 1
            for segment in group
        ]

    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema)).add("commit_no", LONG)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.sql(
        f"SELECT {', '.join(_cast_columns(schema, schema.names))} WHERE false"
    )


def _marker_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _group_segments(segments: Sequence[Segment]) -> list[list[Segment]]:
    groups: dict[str, list[Segment]] = {}
    for segment in segments:
        groups.setdefault(segment.group, []).append(segment)
    return list(groups.values())


def _get_segments_to_merge(segments: Sequence[Segment]) -> list[Segment]:
    return [
        segment
        for group in _group_segments(segments)
        if len(group) > 1
        for segment in group
    ]


def _cast_columns(schema: StructType, null_cols: Container[str]) -> list[str]:
    return [
        f"CAST({'NULL' if column.name in null_cols else column.name} AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    ]
