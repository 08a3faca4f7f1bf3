"""Host-level quality filtering: shrink failure rates towards the corpus mean and drop documents of blocked hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.llm.scratch import broadcast_if_small
from tickgrove.llm.text import WORD_PATTERN, bind_once, sequence_from_one, sanitize_text
from tickgrove.session import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
SIGNAL_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Keep the prior at least as strong as a uniform prior, and finite when all hosts have the same failure rate.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two rules drop the document; all rules count towards its host's failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    mean: float
    strength: float

    def posterior_mean(self, failed_count: Column, doc_count: Column) -> Column:
        return (failed_count + self.mean * self.strength) / (doc_count + self.strength)


def assess_quality_by_host(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the document-level and host-level quality rules to each row of ``docs``.

    Returns ``doc_id``, the `SIGNAL_COLUMNS` and ``base_failed, kept, host, host_failure_rate, host_blocked``.

    A document is kept unless it is too short or too repetitive (``base_failed``) or its host is blocked. Null or empty
    text has no words and fails. Documents with a null host get only the document-level checks and a null host rate.
    Duplicate rows each count towards their host's rate. Long texts are not truncated, and empty input returns no rows.
    """
    signals = materialize(compute_text_signals(docs, host))
    host_status = materialize(
        assess_hosts(signals, rules).select("host", "host_failure_rate", "host_blocked")
    )
    failures = rules.failures()
    base_failed = failures["short"] | failures["repetitive"]
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return signals.join(broadcast_if_small(host_status), "host", "left").select(
        "doc_id",
        *SIGNAL_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_blocked).alias("kept"),
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )


def compute_text_signals(docs: DataFrame, host: str = "source") -> DataFrame:
    """Return ``doc_id, host``, the `SIGNAL_COLUMNS` and ``n_lines`` for each document, without a shuffle.

    Only lines that contain a word are counted. ``n_repeat_words`` is the number of words covered by an eight-word
    window that occurs more than once in the text.
    """
    text = F.col("text")
    parsed = docs.select(
        "doc_id", F.col(host).alias("host"), sanitize_text().alias("text")
    ).select(
        "doc_id",
        "host",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_window_words(F.col("words")),
        "n_lines": F.size("lines"),
    }
    return parsed.select(
        "doc_id",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def assess_hosts(signals: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Aggregate rule failures by host and flag the hosts to block.

    Returns ``host, documents, failed``, a ``failed_RULE`` count per rule, and ``host_failure_rate, host_blocked``.

    The rate is the posterior mean under a beta prior fitted to all hosts, so a few bad documents don't block a small
    host. A host is blocked only if its rate is strictly greater than the limit.
    """
    failures = rules.failures()
    host_stats = materialize(
        signals.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.greatest(*failures.values())).alias("failed"),
            *(
                F.count_if(condition).alias(f"failed_{name}")
                for name, condition in failures.items()
            ),
        )
    )
    rate = fit_beta_prior(host_stats).posterior_mean(
        F.col("failed"), F.col("documents")
    )
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to the host failure rates by the method of moments, correcting for sampling variance.

    Hosts are weighted equally, so a single very large host can't dominate the prior.
    """
    rate = F.col("failed") / F.col("documents")
    mean, variance, sampling_noise = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or sampling_noise >= 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by 64-bit hash, and are sorted only for texts that contain a repeat.
    """
    starts = sequence_from_one(F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeat,
            bind_once(
                bind_once(F.sort_array(windows), find_repeated_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    return bind_once(hashes, count_repeated_words)
