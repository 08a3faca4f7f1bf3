"""Versioned storage for ingested price series, bucketed by symbol. Versions share unchanged bars.

Each version is one commit that writes ``bars``: a full rewrite of any series whose history changed, and only the new
bars of the others. Its ``coverage`` table has one row per series, recording the commit of its last full rewrite
(``write_no``), the last commit that appended to it (``last_write_no``), and its valid date range.

Bars are written with Spark's ``bucketBy`` and read through an external table in the session catalog, partitioned by
commit. Each series is therefore read by a single task, and windows and joins by ticker need no shuffle.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.operators.watchlists import TickerFilter, all_tickers
from tickgrove.schemas import LONG, STORE_SCHEMAS, WRITTEN_BAR, struct
from tickgrove.sources.folders import Folder
from tickgrove.sources.tables import Commit, CommitLog, Segment, create_empty_df

SERIES_KINDS = ("ticker", "macro")

# Sentinel for a table with no commits.
EMPTY = Commit(0, "empty", "", [])

_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Spark's bucket file names end with an underscore, the bucket ID and the file extensions.
_BUCKET_ID_EXPR = (
    "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
)


@dataclass(frozen=True)
class SeriesTable(CommitLog):
    """A versioned table of price series. Methods with an optional ``commit`` read the latest version by default."""

    buckets: int

    def coverage(self, commit: Commit | None = None) -> DataFrame:
        """Return the coverage table, with one row per series; see `operators.coverage`."""
        if (commit := commit or self.last() or EMPTY) is EMPTY:
            return create_empty_df(self.spark, STORE_SCHEMAS["coverage"])
        return self.spark.read.load(
            f"{commit.path}/coverage",
            "parquet",
            STORE_SCHEMAS["coverage"],
            **_STRICT_READ_OPTIONS,
        )

    def read(
        self, commit: Commit | None = None, only: TickerFilter = all_tickers
    ) -> DataFrame:
        """Return the bars of both ticker and macro series."""
        return DataFrame.union(
            *(self.bars(kind, only, commit) for kind in SERIES_KINDS)
        ).drop("write_no")

    def bars(
        self, kind: str, only: TickerFilter = all_tickers, commit: Commit | None = None
    ) -> DataFrame:
        """Return the bars of one series kind, partitioned by ``symbol``. Buckets with no selected symbol are pruned."""
        commit = commit or self.last()
        stored_bars = self._scan(commit.live if commit else [], only).filter(
            F.col("kind") == kind
        )
        extents = only(
            self.coverage(commit).filter(F.col("kind") == kind), "symbol"
        ).selectExpr(
            "symbol",
            "write_no AS newest_write",
            "first_date",
            "last_date",
            "fetch_id",
            "run_seq",
        )
        # Join on the bucket column only; any other join key would shuffle the bars.
        live_bars = stored_bars.join(extents.hint("shuffle_hash"), "symbol").filter(
            "write_no >= newest_write"
        )
        return live_bars.filter("bar_date BETWEEN first_date AND last_date").select(
            *STORE_SCHEMAS["series"].names, "write_no"
        )

    def all_written(self) -> DataFrame:
        """Return every bar written by any commit, with its ``write_no``."""
        return self._scan(
            [_get_bars_segment(commit) for commit in self.commits()], all_tickers
        )

    def advance(
        self,
        name: str,
        bars: DataFrame,
        build_coverage: Callable[[DataFrame], DataFrame],
    ) -> Commit:
        """Commit a new version, idempotently by ``name``. ``build_coverage`` receives the new bars as read back.

        Repartition the bars with `clustered` first to write one file per bucket.
        """

        def write_commit(commit: Commit) -> list[Segment]:
            new_segment = _get_bars_segment(commit)
            table_name = f"tickgrove_write_{uuid.uuid4().hex}"
            writer = (
                bars.select(*WRITTEN_BAR)
                .write.bucketBy(self.buckets, "symbol")
                .sortBy("symbol", "bar_date")
            )
            writer.saveAsTable(
                table_name, "parquet", path=Folder(self.spark, new_segment.path).uri()
            )
            # Dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {table_name}")
            new_bars = self.spark.read.load(
                new_segment.path,
                "parquet",
                struct(**WRITTEN_BAR),
                **_STRICT_READ_OPTIONS,
            )
            coverage = build_coverage(
                new_bars.withColumn("write_no", F.lit(commit.number).cast(LONG))
            )
            coverage.to(STORE_SCHEMAS["coverage"]).write.parquet(
                f"{commit.path}/coverage"
            )
            referenced_writes = (
                self._writes_in_use(commit) if commit.live else {new_segment.number}
            )
            return [
                segment
                for segment in (*commit.live, new_segment)
                if segment.number in referenced_writes
            ]

        return self.commit(name, write_commit)

    def clustered(self, bars: DataFrame) -> DataFrame:
        """Repartition the bars by symbol into one partition per bucket."""
        return bars.repartition(self.buckets, "symbol")

    def _writes_in_use(self, commit: Commit) -> set[int]:
        """Return the write numbers spanned by any series. Collects one row per write to the driver."""
        max_write_no = F.max(F.coalesce("last_write_no", "write_no"))
        write_ranges = (
            self.coverage(commit)
            .groupBy("write_no")
            .agg(max_write_no)
            .dropna()
            .collect()
        )
        return {
            write_no
            for first, last in write_ranges
            for write_no in range(first, last + 1)
        }

    def _scan(self, segments: Sequence[Segment], only: TickerFilter) -> DataFrame:
        if not segments:
            return create_empty_df(self.spark, struct(**WRITTEN_BAR, write_no=LONG))
        df = self.spark.table(self._registered(segments))
        if (bucket_ids := only.buckets(self.buckets)) is not None:
            df = df.filter(F.expr(_BUCKET_ID_EXPR).isin(bucket_ids))
        return only(
            df.filter(F.col("write_no").isin([segment.number for segment in segments])),
            "symbol",
        )

    def _registered(self, segments: Sequence[Segment]) -> str:
        """Register the catalog table and its partitions and return its name. Any session can rebuild it from disk."""
        table = f"tickgrove_series_{hashlib.sha256(self.at(1).path.encode()).hexdigest()[:32]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({struct(**WRITTEN_BAR, write_no=LONG).toDDL()}) USING parquet
                OPTIONS (ignoreCorruptFiles 'false', ignoreMissingFiles 'false') PARTITIONED BY (write_no)
                CLUSTERED BY (symbol) SORTED BY (symbol, bar_date) INTO {self.buckets} BUCKETS
                {self._location(f"{self.path}/data")}"""
        )
        partitions = " ".join(
            f"PARTITION (write_no = {segment.number}) {self._location(segment.path)}"
            for segment in segments
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        return table

    def _location(self, path: str) -> str:
        escaped_uri = (
            Folder(self.spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_uri}'"


def _get_bars_segment(commit: Commit) -> Segment:
    return Segment("bars", commit.number, f"{commit.path}/bars")
