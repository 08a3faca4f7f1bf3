"""Incremental secret scanning: texts are deduplicated by content hash and scanned once per rule version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgrove.llm.scratch import (
    broadcast_if_small,
    is_broadcastable,
    scratch_space,
    write_table,
)
from tickgrove.llm.secret_rules import ALL_RULES, SecretRule
from tickgrove.llm.text import content_digest, bind_once, sanitize_text
from tickgrove.session import materialize
from tickgrove.sources.folders import Folder

REDACTED = "[REDACTED]"

_LEDGER_SCHEMA = "blob binary, rule_version string, start long, end long"
_FINDINGS_TYPE = "array<struct<start: long, rank: int, end: long, kind: string>>"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


class BlobLedger:
    """An append-only Parquet table that records which rule versions have scanned each blob, and their findings.

    A blob is a text identified by its SHA-256. It has one entry per finding, or an entry with a null span for a rule
    that found nothing. The ledger stores no text, so it contains no secrets. Duplicate entries are harmless.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = ALL_RULES
    ) -> None:
        self._spark = spark
        self._path = path
        self._rules = rules

    def entries(self) -> DataFrame:
        """Return ``blob, rule_version, start, end`` for the current rule versions."""
        Folder(self._spark, self._path).create()
        ledger_df = self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._path)
        return ledger_df.filter(F.col("rule_version").isin(self._versions))

    def scan(self, df: DataFrame) -> int:
        """Scan the (``text``, rule version) pairs not yet in the ledger, and return how many were scanned."""
        blobs_df = df.select(
            content_digest(sanitize_text()).alias("blob"), sanitize_text().alias("text")
        )
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit(self._versions), F.coalesce("seen", F.array())
        )
        pending_df = (
            blobs_df.select("blob")
            .distinct()
            .join(scanned_df, "blob", "left")
            .select("blob", pending_rules.alias("due"))
        )
        with scratch_space(self._spark) as scratch:
            pending_df = scratch.save(pending_df.filter(F.size("due") > 0))
            pair_count = pending_df.agg(F.sum(F.size("due"))).first()[0] or 0
            if pair_count:
                if is_broadcastable(pending_df.select("blob")):
                    blobs_df = blobs_df.join(
                        F.broadcast(pending_df.select("blob")), "blob", "left_semi"
                    )
                write_table(
                    self._entries_of(
                        blobs_df.dropDuplicates(["blob"]).join(pending_df, "blob")
                    ),
                    self._path,
                    "append",
                )
        return pair_count

    def with_findings(self, df: DataFrame) -> DataFrame:
        """Add or replace a ``findings`` column with the ledger's findings for each row's ``text``.

        Findings are an array of ``start, rank, end, kind`` structs, sorted by start and then by rule rank. Offsets are
        in code points and ``end`` is exclusive. Findings of different kinds may overlap.
        """
        rank = F.array_position(F.lit(self._versions), F.col("rule_version")).cast(
            "int"
        )
        kind = F.element_at(F.lit([rule.kind for rule in self._rules]), rank)
        finding = F.struct("start", rank.alias("rank"), "end", kind.alias("kind"))
        # Serialize the arrays to JSON so that their size can be measured before broadcasting.
        findings_json = F.to_json(F.sort_array(F.collect_set(finding))).alias("listed")
        findings_df = materialize(
            self.entries()
            .filter(F.col("start").isNotNull())
            .groupBy("blob")
            .agg(findings_json)
        )
        keyed_df = df.select(
            F.struct("*").alias("row"), content_digest(sanitize_text()).alias("blob")
        )
        findings = F.coalesce(
            F.from_json("listed", _FINDINGS_TYPE), F.array().cast(_FINDINGS_TYPE)
        )
        joined_df = keyed_df.join(broadcast_if_small(findings_df), "blob", "left")
        return joined_df.select(
            F.col("row").withField("findings", findings).alias("row")
        ).select("row.*")

    @property
    def _versions(self) -> list[str]:
        return [rule.version for rule in self._rules]

    def _entries_of(self, blobs_df: DataFrame) -> DataFrame:
        """Apply each blob's pending rules and return the new ledger entries.

        Spark doesn't report match offsets, so they are computed as a running sum of match and gap lengths.
        """
        rule_matches = [
            F.struct(
                F.lit(rule.version).alias("rule_version"),
                F.when(
                    F.array_contains("due", rule.version),
                    _find_rule_matches(F.col("text"), rule),
                ).alias("matches"),
            )
            for rule in self._rules
        ]
        matches_df = (
            blobs_df.select("blob", "due", F.inline(F.array(*rule_matches)))
            .filter(F.array_contains("due", F.col("rule_version")))
            .select(
                "blob",
                "rule_version",
                F.posexplode_outer("matches").alias("place", "match"),
            )
        )
        running_window = (
            Window.partitionBy("blob", "rule_version")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end = F.when(
            F.col("match.counts"),
            F.sum(F.col("match.gap") + F.col("match.length")).over(running_window),
        )
        spans_df = matches_df.withColumn("end", end).withColumn(
            "start", F.col("end") - F.col("match.length")
        )
        return spans_df.select("blob", "rule_version", "start", "end")


def scan_secrets(
    df: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = ALL_RULES
) -> DataFrame:
    """Update the ledger and return ``df`` with a ``findings`` column.

    Each row is one version of a file: a ``text`` plus any identifying columns, such as a path and a commit, or a
    ``doc_id``. Those columns pass through unchanged, including nulls and duplicates; only an existing ``findings``
    column is replaced. Null and empty texts have no findings. Long texts are scanned in full, and empty input returns
    no rows.
    """
    ledger = BlobLedger(df.sparkSession, ledger_path, rules)
    ledger.scan(df)
    return ledger.with_findings(df)


def redact_secrets(
    df: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = ALL_RULES
) -> DataFrame:
    """Redact findings in ``text``, keeping all rows and columns. Overlapping or adjacent findings are merged."""
    ledger = BlobLedger(df.sparkSession, ledger_path, rules)
    ledger.scan(df)
    findings_df = ledger.with_findings(df.select(F.struct("*").alias("row"), "text"))
    redacted_text = F.when(
        F.size("findings") > 0, _redact_text(sanitize_text(), F.col("findings"))
    ).otherwise(F.col("text"))
    return findings_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Return an array with one struct per match, or null if there are no matches.

    ``gap`` is the distance from the previous match, ``length`` is the match length, and ``counts`` is whether the
    capture group meets the rule's ``min_length``.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("group"),
    )

    def measure_match(part: Column) -> Column:
        gap, length, group_length = (
            F.length(part[name]) for name in ("before", "whole", "group")
        )
        return F.struct(
            gap.alias("gap"),
            length.alias("length"),
            (group_length >= rule.min_length).alias("counts"),
        )

    matches = F.filter(parts, lambda part: part["whole"].isNotNull())
    return F.when(text.rlike(rule.pattern), F.transform(matches, measure_match))


def _redact_text(text: Column, findings: Column) -> Column:
    """Replace the spans covered by ``findings`` with `REDACTED`.

    With starts and ends sorted independently, the text to keep runs from each end to the next start.
    """
    starts = F.array_append(
        F.sort_array(findings["start"]), F.length(text).cast("long") + 1
    )
    ends = F.array_prepend(F.sort_array(findings["end"]), F.lit(0).cast("long"))
    gaps = F.zip_with(
        ends,
        starts,
        lambda end, start: F.struct(end.alias("start"), (start - end).alias("length")),
    )
    gaps = F.filter(gaps, lambda gap, index: (gap["length"] > 0) | (index == 0))

    def extract_gaps(utf32_text: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            encoded = F.substring(
                utf32_text,
                (4 * gap["start"] + 1).cast("int"),
                (4 * gap["length"]).cast("int"),
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        return F.transform(gaps, decode_gap)

    # UTF-32 is fixed-width, so a code point can be located without scanning the preceding text.
    return F.array_join(bind_once(F.encode(text, "UTF-32"), extract_gaps), REDACTED)
