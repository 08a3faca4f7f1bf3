"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar is fixed. Labelled documents are used to learn a lexicon of insulting words and stems, in any language,
and to calibrate the weight of the matched clauses to a probability. A score depends only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgrove.llm.clause_grammar import (
    KNOWN_INSULTS,
    LONGEST_STEM,
    SHORTEST_STEM,
    ClauseMatcher,
    Lexicon,
    compose_grammar,
)
from tickgrove.llm.scratch import ScratchSpace, broadcast_if_small, scratch_space
from tickgrove.llm.text import bind_once, sequence_from_one, sanitize_text
from tickgrove.operators.keyed import prepare_for_skew_join

# Maximum number of labelled ids used for training. This also bounds the lexicon size.
MAX_EXAMPLES = 250_000

_WORD_PATTERN = r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)?"
_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()})
)

# Prior pseudo-counts of toxic and clean documents for each known insult.
_KNOWN_TOXIC, _KNOWN_CLEAN = 4, 1

# A term is a candidate if its toxic rate exceeds the base rate by this fraction of the gap between the base rate
# and 1, with a margin of this many standard errors.
_SUSPECT_RISE, _STANDARD_ERRORS = 0.25, 2.5

# The intercept, then one coefficient per `_calibration_features` column. Used as initial values and as the prior mean.
_PRIOR_COEFFICIENTS = (-3.0, 3.0, 0.5)
_PRIOR_PRECISION = 0.25
_MAX_NEWTON_STEPS = 100

# Total insult weight at which the prior coefficients classify a text of any length as toxic.
_DECISION_WEIGHT_THRESHOLD = math.expm1(
    -_PRIOR_COEFFICIENTS[0] / _PRIOR_COEFFICIENTS[1]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibration coefficients. Defaults to the untrained model: known insults and prior coefficients."""

    lexicon: Lexicon = Lexicon(
        dict.fromkeys(KNOWN_INSULTS, _KNOWN_TOXIC / (_KNOWN_TOXIC + _KNOWN_CLEAN))
    )
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, clauses: Column, text: Column) -> Column:
        intercept, *slopes = self.coefficients
        logit = sum(
            (
                slope * feature
                for slope, feature in zip(slopes, _calibration_features(clauses, text))
            ),
            F.lit(intercept),
        )
        return 1 / (1 + F.exp(-logit))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the full text of ``docs`` (``doc_id, text``) that have ``labels`` (``doc_id, toxic`` as 0 or 1).

    At most ``max_examples`` labelled ids are sampled, by smallest hash. With no examples, the default model is
    returned. Null ids and null labels are ignored, and an id with conflicting labels is toxic. Exact duplicates and
    most near-duplicates count once, so that a heavily duplicated text doesn't make its harmless words look toxic.
    """
    labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic") != 0).alias("toxic"))
    )
    with scratch_space(docs.sparkSession) as scratch:
        labels = broadcast_if_small(
            scratch.save(labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
        )
        labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
            labels, "doc_id"
        )
        deduplicated = labelled.groupBy(
            bind_once(_distinct_words(), _near_duplicate_key), "toxic"
        ).agg(F.min("text").alias("text"))
        examples = scratch.save(
            deduplicated.select(
                F.monotonically_increasing_id().alias("example"), "toxic", "text"
            )
        )
        lexicon = _learn_lexicon(examples, scratch)
        return ToxicityModel(lexicon, _fit_calibration(examples, lexicon))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id, score, predicted, clauses`` for each row of ``docs`` (``doc_id, text``), without a shuffle.

    ``predicted`` is 1 if the score is at least 0.5. ``clauses`` lists the ``start, end, weight`` of every matched
    clause, with offsets in code points. A null or empty text scores the same as any text with no matches, and long
    texts are not truncated. Duplicate rows are preserved, and empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    matched = texts.withColumn(
        "clauses", _match_toxic_clauses(model.lexicon, F.col("text"))
    )
    score = model.score(F.col("clauses"), F.col("text"))
    return matched.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "clauses",
    )


def remove_toxic(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Filter out the rows of ``docs`` that are predicted to be toxic, preserving all columns."""
    return docs.filter(
        model.score(
            _match_toxic_clauses(model.lexicon, sanitize_text()), sanitize_text()
        )
        < 0.5
    )


def _match_toxic_clauses(lexicon: Lexicon, text: Column) -> Column:
    grammar = compose_grammar()

    @F.arrow_udf("array<struct<start: long, end: long, weight: double>>")
    def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(grammar, lexicon)
        for texts in batches:
            yield pa.array(
                [list(matcher.matches(text.as_py())) for text in texts], _CLAUSES_TYPE
            )

    return match_clauses(text)


def _calibration_features(clauses: Column, text: Column) -> list[Column]:
    """Return the total clause weight and the weight per thousand characters, both log-scaled."""
    total_weight = F.aggregate(clauses["weight"], F.lit(0.0), lambda acc, x: acc + x)
    return [
        F.log1p(total_weight),
        F.log1p(1000 * total_weight / F.greatest(F.length(text), F.lit(200))),
    ]


def _distinct_words() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(
            F.replace(F.lower("text"), F.lit("’"), F.lit("'")), F.lit(_WORD_PATTERN), 0
        )
    )


def _near_duplicate_key(words: Column) -> Column:
    """Return a bottom-2 MinHash key over word trigrams. Near-duplicates usually share it; other texts rarely do."""
    starts = sequence_from_one(F.greatest(F.size(words) - 2, F.lit(1)))
    return F.xxhash64(
        F.slice(
            F.sort_array(
                F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, 3)))
            ),
            1,
            2,
        )
    )


def _learn_lexicon(examples: DataFrame, scratch: ScratchSpace) -> Lexicon:
    """Learn the words and stems that best explain the toxic documents, weighted by their toxic rate.

    A candidate term is dropped if it only co-occurs with stronger terms: that is, if in every toxic document that
    contains it, the higher-ranked words already reach the decision threshold.
    """
    word = F.explode(_distinct_words()).alias("word")
    occurrences = examples.select(
        "example", word, F.col("toxic").cast("int"), F.lit(1).alias("seen")
    )
    word_counts = scratch.save(occurrences.groupBy("word").agg(*_count_aggregates()))
    candidates = occurrences.filter("toxic = 1").join(
        broadcast_if_small(scratch.save(_find_candidate_words(word_counts, scratch))),
        "word",
    )
    rank_window = Window.partitionBy("example").orderBy(F.desc("bound"), "word")
    is_explained = (
        F.sum("weight").over(rank_window.rowsBetween(Window.unboundedPreceding, -1))
        >= _DECISION_WEIGHT_THRESHOLD
    )
    selected = candidates.withColumn("explained", is_explained).filter(
        "explained IS NOT TRUE"
    )
    learned_terms = selected.select("term", "is_word", "weight").distinct().collect()

    known_weights = dict(ToxicityModel().lexicon.words)
    for row in word_counts.filter(F.col("word").isin(KNOWN_INSULTS)).collect():
        known_weights[row.word] = (row.toxic + _KNOWN_TOXIC) / (
            row.seen + _KNOWN_TOXIC + _KNOWN_CLEAN
        )
    return Lexicon(
        words=known_weights
        | {row.term: row.weight for row in learned_terms if row.is_word},
        stems={row.term: row.weight for row in learned_terms if not row.is_word},
    )


def _find_candidate_words(word_counts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the words that have a candidate term, each with its highest-ranked term.

    A term must also qualify on just the words assigned to it. Otherwise a short stem would inherit the counts of a
    longer one.
    """
    toxic_count, total_count = word_counts.agg(*_count_aggregates()).first()
    base_rate = toxic_count / total_count if total_count else 0
    is_candidate = _wilson_lower_bound() > base_rate + _SUSPECT_RISE * (1 - base_rate)
    terms = word_counts.select("*", F.inline(_expand_terms(F.col("word"))))
    metrics = {
        "bound": _wilson_lower_bound(),
        "weight": F.col("toxic") / (F.col("seen") + 1),
    }
    candidates = (
        terms.groupBy("term", "is_stem")
        .agg(*_count_aggregates())
        .filter(is_candidate)
        .withColumns(metrics)
    )
    candidates = broadcast_if_small(scratch.save(candidates.drop("toxic", "seen")))
    sort_key = F.struct(
        "bound",
        F.length("term").alias("length"),
        (~F.col("is_stem")).alias("is_word"),
        "term",
        "weight",
    )
    best_terms = (
        terms.join(candidates, ["term", "is_stem"])
        .groupBy(*word_counts.columns)
        .agg(F.max(sort_key).alias("best"))
    )
    best_terms = scratch.save(best_terms.select(*word_counts.columns, "best.*"))
    confirmed_terms = (
        best_terms.groupBy("term", "is_word")
        .agg(*_count_aggregates())
        .filter(is_candidate)
    )
    return best_terms.join(
        prepare_for_skew_join(confirmed_terms), ["term", "is_word"], "left_semi"
    ).drop("toxic", "seen")


def _count_aggregates() -> list[Column]:
    return [F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")]


def _expand_terms(word: Column) -> Column:
    """Return an array of the word's stems followed by the word itself."""

    def build_term(text: Column, is_stem: bool) -> Column:
        return F.struct(text.alias("term"), F.lit(is_stem).alias("is_stem"))

    lengths = F.filter(
        F.lit(list(range(SHORTEST_STEM, LONGEST_STEM + 1))),
        lambda length: length <= F.length(word),
    )
    return F.array_append(
        F.transform(lengths, lambda length: build_term(F.left(word, length), True)),
        build_term(word, False),
    )


def _wilson_lower_bound() -> Column:
    """Return the lower bound of the Wilson score interval for the toxic rate."""
    toxic = F.col("toxic")
    total = F.col("seen")
    z = _STANDARD_ERRORS
    return (
        toxic + z**2 / 2 - z * F.sqrt(toxic * (1 - toxic / total) + z**2 / 4)
    ) / (total + z**2)


def _fit_calibration(examples: DataFrame, lexicon: Lexicon) -> tuple[float, ...]:
    """Fit a logistic regression on all examples, after aggregating them into bins by feature value."""
    features = _calibration_features(
        _match_toxic_clauses(lexicon, F.col("text")), F.col("text")
    )
    binned = examples.select(
        "toxic",
        *(
            F.round(feature, 1).alias(f"x{index}")
            for index, feature in enumerate(features)
        ),
    )
    bins = (
        binned.groupBy(*binned.columns[1:])
        .agg(F.count_if("toxic"), F.count("*"))
        .collect()
    )
    bins = np.array(sorted((1.0, *row) for row in bins)).reshape(
        -1, len(_PRIOR_COEFFICIENTS) + 2
    )
    inputs = bins[:, :-2]
    toxic_counts = bins[:, -2]
    total_counts = bins[:, -1]
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        gradient = inputs.T @ (
            toxic_counts - total_counts * probs
        ) - _PRIOR_PRECISION * (coefficients - _PRIOR_COEFFICIENTS)
        hessian = (
            inputs.T * total_counts * probs * (1 - probs)
        ) @ inputs + _PRIOR_PRECISION * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.tolist())
