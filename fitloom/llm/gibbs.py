"""Distributed Gibbs sampling of seating arrangements for a hierarchical Pitman-Yor bigram model (Teh, 2006).

In the Chinese restaurant process representation, each context word has a restaurant, and each of its tables is
one customer of the shared root restaurant. The root's base distribution is uniform over the vocabulary plus one
unknown word. Each Gibbs sweep runs as a single query:

1. Given each restaurant's mass and the root distribution, every shard resamples its bigrams' table counts
   independently.
2. The word shards aggregate the table counts, then resample the root tables, the masses and the root distribution.

A bigram seen once always has exactly one table, so only repeated bigrams are resampled.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.functions.arrays import sum_by_group
from fitloom.llm.bigrams import Grid
from fitloom.llm.seating import PitmanYor
from fitloom.operators.parcels import MESSAGE_SCHEMA, Inbox, receive
from fitloom.sources.scratch import materialize, scratch_scope

# Aggregates over a shard's words, attached to just one of that shard's messages.
_STATS_FIELDS = {
    "n_words": "long",
    "n_customers": "long",
    "n_tables": "long",
    "share": "double",
}
_MESSAGE_WITH_STATS_SCHEMA = ", ".join(
    [MESSAGE_SCHEMA, *map(" ".join, _STATS_FIELDS.items())]
)


@dataclass(frozen=True)
class SamplingSettings:
    """Priors for the context and root levels, and the numbers of burn-in and retained sweeps."""

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    root: PitmanYor = PitmanYor(discount=0.6, strength=10.0)
    n_burn_in: int = 3
    n_samples: int = 3
    seed: int = 100

    def __post_init__(self):
        if self.n_burn_in < 1 or self.n_samples < 1:
            raise ValueError("n_burn_in and n_samples must be at least 1")


@dataclass(frozen=True)
class SeatingModel:
    """A fitted model: training corpus statistics and sharded model state, stored as messages in ``parcels``.

    ``counts`` messages hold the bigram counts, and ``words`` messages hold the per-word counts that are constant
    across sweeps. Each sample ``s`` adds ``tables s``, the table counts of repeated bigrams, and ``totals s``,
    the context table, root customer and root table counts of each word.
    """

    parcels: DataFrame
    n_tokens: int
    n_words: int
    root_totals: list[tuple[int, int]]


@dataclass(frozen=True)
class _SweepState:
    """Global state shared by all shards during one sweep."""

    grid: Grid
    sampling: SamplingSettings
    n_words: int
    number: int = 0
    root_tables: int = 0
    root_share: float = 1.0

    def draws(self, *stream_ids: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so retried tasks draw the same values."""
        return np.random.default_rng([self.sampling.seed, self.number, *stream_ids])

    def kind(self, name: str) -> str:
        return f"{name} {self.number - self.sampling.n_burn_in}"


def sample_seatings(
    counts: DataFrame, grid: Grid, sampling: SamplingSettings
) -> SeatingModel:
    """Run Gibbs sweeps over materialized bigram counts, collecting only a few aggregates per sweep to the driver."""
    with scratch_scope(counts.sparkSession) as persist_result:
        partial_counts = receive(
            counts, grid.n_shards, partial(_split_singleton_pairs, grid)
        )
        fixed_counts = materialize(
            receive(
                partial_counts,
                grid.n_shards,
                _merge_fixed_counts,
                _MESSAGE_WITH_STATS_SCHEMA,
            )
        )
        corpus_stats = _sum_stats(fixed_counts)
        sweep, weights = _SweepState(grid, sampling, corpus_stats.n_words), []
        model_parts = [_filter_by_kind(fixed_counts, "words")]
        root_totals = []

        for sweep_idx in range(sampling.n_burn_in + sampling.n_samples):
            pairs = reduce(
                DataFrame.union, weights, _filter_by_kind(fixed_counts, "repeated")
            )
            partial_counts = receive(
                pairs, grid.n_shards, partial(_resample_pair_tables, sweep)
            ).union(_filter_by_kind(fixed_counts, "words"))
            state = materialize(
                receive(
                    partial_counts,
                    grid.n_shards,
                    partial(_resample_root_tables, sweep),
                    _MESSAGE_WITH_STATS_SCHEMA,
                )
            )
            root_stats, weights = _sum_stats(state), [_filter_by_kind(state, "tallies")]
            if sweep_idx >= sampling.n_burn_in:
                model_parts.append(
                    _filter_by_kind(state, sweep.kind("tables"), sweep.kind("totals"))
                )
                root_totals.append((root_stats.n_customers, root_stats.n_tables))
            sweep = replace(
                sweep,
                number=sweep_idx + 1,
                root_tables=root_stats.n_tables,
                root_share=root_stats.share,
            )

        messages = counts.union(persist_result(reduce(DataFrame.union, model_parts)))
        return SeatingModel(
            messages, corpus_stats.n_customers, corpus_stats.n_words, root_totals
        )


def _filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    return df.filter(col("kind").isin(*kinds)).drop(*_STATS_FIELDS)


def _sum_stats(df: DataFrame) -> Row:
    return (
        df.agg(*(F.sum(name).alias(name) for name in _STATS_FIELDS)).fillna(0).first()
    )


def _with_stats(messages: pa.Table, **stats: float) -> pa.Table:
    for name, dtype in _STATS_FIELDS.items():
        values = pa.array(
            [stats.get(name, 0)] * len(messages),
            pa.int64() if dtype == "long" else pa.float64(),
        )
        messages = messages.append_column(name, values)
    return messages


class _PairIndex:
    """The distinct word IDs in a shard's bigrams, with the index of each bigram's context and next word (dish)."""

    def __init__(self, grid: Grid, shard_id: int, keys: np.ndarray):
        self.ids, indices = np.unique(
            np.concatenate(grid.pairs(shard_id, keys)), return_inverse=True
        )
        self.contexts, self.dishes = indices.reshape(2, len(keys))

    def tally(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return sum_by_group(self.contexts, values, len(self.ids)), sum_by_group(
            self.dishes, values, len(self.ids)
        )


def _split_singleton_pairs(grid: Grid, inbox: Inbox) -> pa.Table:
    keys, counts = inbox.read("counts", 2)
    pairs = _PairIndex(grid, inbox.number, keys)
    partial_counts = (
        grid.slots(pairs.ids),
        pairs.tally(counts)[0],
        *pairs.tally(counts == 1),
    )
    repeated = inbox.keep("repeated", keys[counts > 1], counts[counts > 1])
    return pa.concat_tables(
        [
            repeated,
            grid.route_words(pairs.ids).send(inbox.number, "tallies", *partial_counts),
        ]
    )


def _merge_fixed_counts(inbox: Inbox) -> pa.Table:
    slots, *partial_counts = inbox.read("tallies", 4)
    counts, *singleton_tables = (
        sum_by_group(slots, values, 1) for values in partial_counts
    )
    words = _with_stats(
        inbox.keep("words", counts, *singleton_tables),
        n_words=(counts > 0).sum(),
        n_customers=counts.sum(),
    )
    return pa.concat_tables(
        [words, _with_stats(inbox.keep("repeated", *inbox.read("repeated", 2)))]
    )


def _resample_pair_tables(sweep: _SweepState, inbox: Inbox) -> pa.Table:
    keys, counts = inbox.read("repeated", 2)
    grid = sweep.grid
    context_prior = sweep.sampling.contexts
    pairs = _PairIndex(sweep.grid, inbox.number, keys)
    if sweep.number == 0:
        tables = context_prior.guess_tables(counts)
    else:
        masses, root_weights = (
            inbox.read("tallies", 2).astype(np.int32).view(np.float32).astype(float)
        )
        new_table_weights = (
            masses[pairs.contexts] * root_weights[pairs.dishes] / sweep.root_share
        )
        tables = context_prior.draw_tables(
            counts, new_table_weights, sweep.draws(1, inbox.number)
        )
    partial_counts = grid.route_words(pairs.ids).send(
        inbox.number, "tallies", grid.slots(pairs.ids), *pairs.tally(tables)
    )
    return pa.concat_tables([partial_counts, inbox.keep("tables", tables)])


def _resample_root_tables(sweep: _SweepState, inbox: Inbox) -> pa.Table:
    counts, context_tables, customers = inbox.read("words", 3)
    slots, tables_by_context, tables_by_word = inbox.read("tallies", 3)
    context_tables += sum_by_group(slots, tables_by_context, len(counts))
    customers += sum_by_group(slots, tables_by_word, len(counts))

    root_prior = sweep.sampling.root
    rng = sweep.draws(2, inbox.number)
    new_table_weight = root_prior.draw_mass(
        max(sweep.root_tables, sweep.n_words), sweep.draws(3)
    ) / (sweep.n_words + 1)
    tables = root_prior.draw_tables(
        customers, np.full(len(counts), new_table_weight), rng
    )
    root_weights = root_prior.draw_shares(customers, tables, new_table_weight, rng)
    # Slot 0 is the unknown word in the first shard, and unused in the others.
    root_weights[0] *= inbox.number == 0

    masses = sweep.sampling.contexts.draw_mass(context_tables, rng)
    weights = (
        values.astype(np.float32).view(np.int32)[slots]
        for values in (masses, root_weights)
    )
    totals = inbox.keep(sweep.kind("totals"), context_tables, customers, tables)
    return pa.concat_tables(
        [
            _with_stats(inbox.answer("tallies", *weights)),
            _with_stats(inbox.keep(sweep.kind("tables"), *inbox.read("tables", 1))),
            _with_stats(
                totals,
                n_customers=customers.sum(),
                n_tables=tables.sum(),
                share=root_weights.sum(),
            ),
        ]
    )
