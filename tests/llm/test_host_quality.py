import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    multiset,
    make_random_text,
    split_words,
)
from tests.made_up import make_df
from tickgrove.llm.host_quality import (
    SIGNAL_COLUMNS,
    fit_beta_prior,
    assess_quality_by_host,
)

SCHEMA = "doc_id long, text string, source string"


def reference_signals(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A\n",
        "\n",
        " \n",
        "#😀\t",
        "a\r\n",
        "<\u00a0> ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for doc_id in range(200)
    ]
    repeated_phrase = make_random_text("nine", 9)
    rows += [
        *EDGE_CASE_ROWS,
        (-1, f"{repeated_phrase} {make_random_text('tie', 42)} {repeated_phrase}"),
        (-2, make_random_text("tie", 20)),
        (-3, "a " * 50_000),
    ]
    quality_df = assess_quality_by_host(
        documents(spark, [(*row, None) for row in rows], SCHEMA)
    )
    assert multiset(
        quality_df.select("doc_id", *SIGNAL_COLUMNS, "base_failed")
    ) == multiset((doc_id, *reference_signals(text)) for doc_id, text in rows)
    assert quality_df.filter(
        "kept = base_failed OR host_failure_rate IS NOT NULL"
    ).isEmpty()


def test_blocks_large_failing_host_but_not_host_with_small_sample(spark, either_join):
    hosts = {f"usual{i}": (20, i % 4) for i in range(40)} | {
        "spam": (200, 140),
        "unlucky": (3, 2),
    }
    rows = [
        (1, "short" if n < num_failed else make_random_text(n, 30), host)
        for host, (size, num_failed) in hosts.items()
        for n in range(size)
    ]
    quality_df = assess_quality_by_host(documents(spark, rows, SCHEMA))
    kept_counts = dict(quality_df.filter("kept").groupBy("host").count().collect())
    assert kept_counts == {
        host: size - num_failed
        for host, (size, num_failed) in hosts.items()
        if host != "spam"
    }
    rates = dict(quality_df.select("host", "host_failure_rate").collect())
    assert 0 < rates["usual0"] < rates["unlucky"] < 0.4 and 0.65 < rates["spam"] < 0.7


def test_host_with_failure_rate_of_exactly_half_is_not_blocked(spark):
    quality_df = assess_quality_by_host(
        documents(
            spark,
            [(1, "short", "even"), (2, make_random_text(2, 30), "even")] * 4,
            SCHEMA,
        )
    )
    assert set(multiset(quality_df.select("doc_id", "host_failure_rate", "kept"))) == {
        (1, 0.5, False),
        (2, 0.5, True),
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    hosts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist())
    prior = fit_beta_prior(make_df(spark, "documents long, failed long", hosts))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.12)
