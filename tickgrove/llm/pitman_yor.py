"""Fit a hierarchical Pitman-Yor language model (Teh, 2006) by Gibbs sampling over a whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
These restaurants share a parent, which has one customer for each of their tables and a uniform base distribution over
the vocabulary plus one unknown word. Each sweep resamples the context restaurants' table counts given the parent's
predictive probabilities, then the parent's table counts given theirs. The model stores every word and every word pair
(bigram) without pruning, along with the table counts from the sweeps after burn-in.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickgrove.llm.batches import find_run_starts, slice_text_batches
from tickgrove.llm.bigram_cells import (
    CELL_SCHEMA,
    MAX_FREQUENT_WORDS,
    Codebook,
    PairPartitioner,
    ValueLookup,
    WordValueLookup,
    iter_cells,
    from_cell,
    compress_columns,
    hash_pairs,
    tokenize_texts,
    encode_cell,
)
from tickgrove.llm.scratch import ScratchSpace, scratch_space, write_table
from tickgrove.llm.seating import (
    sample_auxiliary_variables,
    sample_table_counts,
    build_stirling_table,
)
from tickgrove.llm.text import sanitize_text

SLICE_BYTES = 2**22

# Cell kinds in a model: pairs seen once, repeated pairs, and the repeated pairs' table counts for one retained sample.
SINGLE = "single"
REPEATED = "repeated"
SEATING = "seating"

_MIN_SHARDS = 8
_SWEPT_TOGETHER, _DRAWN_TOGETHER = 5, 8
_JOIN_COUNTS_TYPE = pa.struct(
    {"word": pa.int64(), "as_context": pa.int64(), "as_dish": pa.int64()}
)
_SWEEP_SCHEMA = CELL_SCHEMA.append(pa.field("sharers", pa.list_(_JOIN_COUNTS_TYPE)))


@dataclass(frozen=True)
class PitmanYorSettings:
    """Hyperparameters of the context restaurants and their parent, plus the Gibbs sampler settings.

    The first ``burn_in`` sweeps are discarded and the next ``samples`` are retained. ``shard_tokens``, ``fan_out`` and
    ``frequent_words`` only control how the work is distributed.
    """

    discount: float = 0.85
    concentration: float = 1.0
    parent_discount: float = 0.6
    parent_concentration: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    shard_tokens: int = 2_000_000
    fan_out: int = 256
    frequent_words: int = MAX_FREQUENT_WORDS

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1.")
        if min(self.concentration, self.parent_concentration, self.samples) <= 0:
            raise ValueError(
                "Concentrations and the number of samples must be positive."
            )
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``words`` has ``word, count``, then one back-off weight per sample, then one parent probability per sample.
    ``unknown`` holds the same values for an out-of-vocabulary word, and ``pairs`` holds the cells of all ``shards``.
    """

    settings: PitmanYorSettings
    tokens: int
    vocabulary: int
    shards: int
    unknown: list[float]
    words: DataFrame
    pairs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        summary = json.loads(spark.read.text(f"{folder}/summary").first()[0])
        settings = PitmanYorSettings(**summary.pop("settings"))
        return cls(
            settings,
            **summary,
            words=spark.read.parquet(f"{folder}/words"),
            pairs=_read_pairs(spark, folder),
        )


@dataclass(frozen=True)
class _SamplerState:
    """Per-word state of the Gibbs sampler, with the totals of the parent restaurant.

    ``words`` has ``word, count``, the number of ``tables`` in the word's own restaurant, and its ``parent_customers``
    and ``parent_tables`` in the parent. Words seen once are omitted because all four values are always 1.
    """

    settings: PitmanYorSettings
    vocabulary: int
    words: DataFrame
    parent_customers: int
    parent_tables: int

    def parent_probability(
        self, customers: Column | int, tables: Column | int
    ) -> Column | float:
        discount = self.settings.parent_discount
        concentration = self.settings.parent_concentration
        base_mass = (concentration + discount * self.parent_tables) / (
            self.vocabulary + 1
        )
        return (customers - discount * tables + base_mass) / (
            concentration + self.parent_customers
        )


def fit_language_model(
    docs: DataFrame, folder: str, settings: PitmanYorSettings = PitmanYorSettings()
) -> LanguageModel:
    """Fit a model on the ``text`` column of ``docs`` and save it to a new ``folder``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended; a null text yields
    only that token. Duplicate rows are counted each time. With an empty input the model contains only the unknown word,
    with probability 1. The result depends on the seed but not on how the rows are partitioned.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    with scratch_space(spark) as scratch:
        word_counts = scratch.save(_count_words(texts))
        num_tokens, vocab_size, num_singletons = word_counts.agg(
            F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)
        ).first()
        num_tokens = num_tokens or 0
        codebook = Codebook(word_counts, settings.frequent_words)
        num_shards = max(math.ceil(num_tokens / settings.shard_tokens), _MIN_SHARDS)
        pair_counts = _count_pairs(
            texts, codebook, PairPartitioner(REPEATED, num_shards, settings.fan_out)
        )
        write_table(pair_counts, f"{folder}/pairs", partition_by="kind")
        pairs = _read_pairs(spark, folder)

        # Initialize the sampler with one table per customer.
        initial_words = word_counts.where("count > 1").withColumns(
            dict.fromkeys(
                ["tables", "parent_customers", "parent_tables"], F.col("count")
            )
        )
        state, retained_states = (
            _SamplerState(settings, vocab_size, initial_words, num_tokens, num_tokens),
            [],
        )
        for sweep in range(settings.burn_in + settings.samples):
            seed = (settings.seed << 16) + 2 * sweep
            context_tables = _resample_context_tables(
                pairs.where(F.col("kind") == REPEATED), state, codebook, seed, scratch
            )
            state = _resample_parent_tables(
                context_tables, state, num_singletons, seed + 1, scratch
            )
            if sweep >= settings.burn_in:
                write_table(
                    context_tables.drop("sharers"),
                    f"{folder}/pairs",
                    "append",
                    partition_by="kind",
                )
                retained_states.append(state)
        write_table(_build_word_table(word_counts, retained_states), f"{folder}/words")

    unknown_values = [
        0,
        *(1 for _ in retained_states),
        *(state.parent_probability(0, 0) for state in retained_states),
    ]
    summary = dict(
        settings=asdict(settings),
        tokens=num_tokens,
        vocabulary=vocab_size,
        shards=num_shards,
        unknown=unknown_values,
    )
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(summary))).write.text(
        f"{folder}/summary"
    )
    return LanguageModel.load(spark, folder)


def _read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(CELL_SCHEMA)).parquet(f"{folder}/pairs")


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            words, tokens, _ = tokenize_texts(batch["text"])
            counts = np.bincount(tokens, minlength=len(words))
            yield pa.record_batch(
                {"word": words[counts > 0], "count": counts[counts > 0]}
            )

    return (
        texts.mapInArrow(count_batches, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _count_pairs(
    texts: DataFrame, codebook: Codebook, partitioner: PairPartitioner
) -> DataFrame:
    """Count word pairs and return two cells per shard: one for pairs seen once and one for repeated pairs.

    Counts are pre-aggregated within each slice of text before the shuffle.
    """

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            words, tokens, _ = tokenize_texts(batch["text"])
            codes = codebook.encode(words)
            pairs, counts = np.unique(
                np.roll(tokens, 1).astype(np.int64) * len(words) + tokens,
                return_counts=True,
            )
            batch_cells = partitioner.deal(
                codes[pairs // len(words)], codes[pairs % len(words)], counts
            )
            yield pa.RecordBatch.from_pylist(list(batch_cells), CELL_SCHEMA)

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pair_columns = [np.empty(0, np.int64)] * 3
        for batch in batches:
            pair_columns = [
                np.concatenate(column)
                for column in zip(
                    pair_columns, *map(from_cell, iter_cells(batch, REPEATED))
                )
            ]
            _aggregate_pair_counts(pair_columns)
        for kind, mask in {
            SINGLE: pair_columns[2] == 1,
            REPEATED: pair_columns[2] > 1,
        }.items():
            cell = encode_cell(
                key[0].as_py(), kind, *(column[mask] for column in pair_columns)
            )
            yield pa.RecordBatch.from_pylist([cell], CELL_SCHEMA)

    schema = from_arrow_schema(CELL_SCHEMA)
    cells = partitioner.finish(texts.mapInArrow(count_batches, schema)).repartition(
        partitioner.shards, "shard"
    )
    return cells.groupBy("shard").applyInArrow(merge_counts, schema)


def _aggregate_pair_counts(pair_columns: list[np.ndarray]) -> None:
    """Sort ``[contexts, words, counts]`` by pair and sum each pair's counts, in place. Sorting also aids compression."""
    keys = pd.factorize(pair_columns[0])[0]
    keys <<= 32
    keys |= pd.factorize(pair_columns[1])[0]
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    pair_columns[2] = np.add.reduceat(pair_columns[2][order], starts)
    for column in (0, 1):
        pair_columns[column] = pair_columns[column][order[starts]]


def _resample_context_tables(
    repeated_pairs: DataFrame,
    state: _SamplerState,
    codebook: Codebook,
    seed: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Resample the table counts of the context restaurants and return one cell per shard.

    The ``sharers`` column holds per-word join counts: the number of customers who joined an existing table. Few pairs
    are repeated, so each task processes several shards and attaches their summed join counts to its first cell.
    """
    settings = state.settings

    def resample_cell(
        cell: dict, lookup: ValueLookup, stirling: np.ndarray
    ) -> tuple[dict, pa.Table]:
        contexts, dishes, customers = from_cell(cell)
        context_starts = find_run_starts(contexts)
        current_tables = lookup(contexts[context_starts])[:, 1]
        parent_probs = lookup(dishes)[:, 2]
        contexts = codebook.decode(contexts)
        dishes = codebook.decode(dishes)
        aux_variables = sample_auxiliary_variables(
            current_tables,
            settings.discount,
            settings.concentration,
            contexts[context_starts],
            seed,
        )
        rates = (
            np.repeat(aux_variables, np.diff(context_starts, append=len(contexts)))
            * parent_probs
        )
        tables = sample_table_counts(
            customers,
            rates,
            settings.discount,
            hash_pairs(contexts, dishes),
            seed,
            stirling,
        )
        has_joins = tables < customers
        join_counts = (customers - tables)[has_joins]
        zeros = np.zeros(has_joins.sum(), np.int64)
        join_count_columns = (
            np.append(contexts[has_joins], dishes[has_joins]),
            np.append(join_counts, zeros),
            np.append(zeros, join_counts),
        )
        return {
            **cell,
            "kind": SEATING,
            "rare": [],
            "data": compress_columns(tables),
        }, pa.table(list(join_count_columns), _JOIN_COUNTS_TYPE.names)

    def resample_group(group: pa.Table, lookup: ValueLookup) -> pa.Table:
        stirling = build_stirling_table(settings.discount)
        seating_cells, join_counts = zip(
            *(
                resample_cell(cell, lookup, stirling)
                for cell in iter_cells(group, REPEATED)
            )
        )
        by_word = pa.concat_tables(join_counts).group_by("word", use_threads=False)
        sums = by_word.aggregate([("as_context", "sum"), ("as_dish", "sum")])
        sums = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in sums.columns],
            _JOIN_COUNTS_TYPE.names,
        )
        join_count_lists = pa.ListArray.from_arrays(
            [0, *[len(sums)] * len(seating_cells)], sums
        )
        return pa.Table.from_pylist(list(seating_cells), CELL_SCHEMA).append_column(
            "sharers", join_count_lists
        )

    parent_prob = state.parent_probability(
        F.col("parent_customers"), F.col("parent_tables")
    )
    words = state.words.select("word", "count", "tables", parent_prob.alias("parent"))
    grouped = repeated_pairs.withColumn(
        "shards", F.expr(f"shard div {_SWEPT_TOGETHER}")
    )
    with WordValueLookup(words, [0, 0, 0], codebook) as word_lookup:
        return scratch.save(
            word_lookup.apply(
                grouped,
                ["shards"],
                REPEATED,
                resample_group,
                from_arrow_schema(_SWEEP_SCHEMA),
            )
        )


def _resample_parent_tables(
    context_tables: DataFrame,
    prev_state: _SamplerState,
    num_singletons: int,
    seed: int,
    scratch: ScratchSpace,
) -> _SamplerState:
    """Resample the table counts of the parent restaurant and return the new sampler state.

    Each token occurs once as a dish (the predicted word) and once as a context, so a word's table count in either role
    is its token count minus its join count in that role.
    """
    settings = prev_state.settings
    tables = np.array([max(prev_state.parent_tables, 1)])
    aux_variable = sample_auxiliary_variables(
        tables,
        settings.parent_discount,
        settings.parent_concentration,
        np.array([0]),
        seed,
    )[0]
    rate = aux_variable / (prev_state.vocabulary + 1)

    @F.arrow_udf("long")
    def sample_parent_tables(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        stirling = build_stirling_table(settings.parent_discount)
        while batch_group := list(islice(batches, _DRAWN_TOGETHER)):
            words, customers = (
                pa.concat_arrays(column).to_numpy() for column in zip(*batch_group)
            )
            rates = np.full(len(words), rate)
            yield pa.array(
                sample_table_counts(
                    customers, rates, settings.parent_discount, words, seed, stirling
                )
            )

    def count_tables(join_count_col: str) -> Column:
        return F.sum("count") - F.coalesce(F.sum(join_count_col), F.lit(0))

    words = scratch.save(
        prev_state.words.select("word", "count")
        .unionByName(
            context_tables.select(F.inline("sharers")), allowMissingColumns=True
        )
        .groupBy("word")
        .agg(
            F.sum("count").alias("count"),
            count_tables("as_context").alias("tables"),
            count_tables("as_dish").alias("parent_customers"),
        )
        .withColumn("parent_tables", sample_parent_tables("word", "parent_customers"))
    )
    totals = words.agg(F.sum("parent_customers"), F.sum("parent_tables")).first()
    return _SamplerState(
        settings,
        prev_state.vocabulary,
        words,
        *(num_singletons + (total or 0) for total in totals),
    )


def _build_word_table(
    word_counts: DataFrame, retained_states: list[_SamplerState]
) -> DataFrame:
    settings = retained_states[0].settings

    def get_sample_column(sample: int, name: str) -> Column:
        return F.coalesce(f"sample_{sample}.{name}", F.lit(1))

    sample_dfs = (
        state.words.drop("count").alias(f"sample_{sample}")
        for sample, state in enumerate(retained_states)
    )
    backoff_cols, parent_cols = [], []
    for sample, state in enumerate(retained_states):
        backoff = (
            settings.concentration
            + settings.discount * get_sample_column(sample, "tables")
        ) / (settings.concentration + F.col("count"))
        parent_prob = state.parent_probability(
            get_sample_column(sample, "parent_customers"),
            get_sample_column(sample, "parent_tables"),
        )
        backoff_cols.append(backoff.alias(f"backoff_{sample}"))
        parent_cols.append(parent_prob.alias(f"parent_{sample}"))
    return reduce(
        lambda acc, sample_df: acc.join(sample_df, "word", "left"),
        sample_dfs,
        word_counts,
    ).select("word", "count", *backoff_cols, *parent_cols)
