"""Document scoring with a hierarchical Pitman-Yor language model trained on the corpus itself."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from fitloom.functions.arrays import lengths_to_offsets, segment_sums
from fitloom.llm.bigrams import (
    EncodedBlock,
    Grid,
    count_pairs,
    encode,
    map_encoded_blocks,
)
from fitloom.llm.blocks import Blocks
from fitloom.llm.gibbs import SamplingSettings, sample_seatings
from fitloom.operators.parcels import Inbox, map_cogroups, receive
from fitloom.sources.scratch import materialize, scratch_scope

_SCORES_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    train_filter: Column | bool = True,
    *,
    sampling: SamplingSettings = SamplingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train a bigram model on the rows matching ``train_filter``, and score every row with it.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Words are identified by a
    64-bit hash. A token's probability is the mean of its predictive probabilities over the sampled seating
    arrangements (see ``gibbs``). No word or bigram is pruned, and the model is never collected or broadcast.

    Returns one row per input row: the integer ID, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram baseline),
    ``score`` (log10 probability under the model) and ``perplexity``. Scores are deterministic for a given input
    and seed.

    Null or blank text yields only the end token, and long text is not truncated. A null condition counts as
    false, and without training rows every score is 0. Duplicate rows are counted separately, and IDs may be null
    or non-unique. Empty input returns no rows. Other columns are ignored.
    """
    blocks = Blocks(
        docs, id_col, text_col, is_training=coalesce(lit(train_filter), lit(False))
    )
    grid = Grid.covering(blocks.n_shards)
    with scratch_scope(docs.sparkSession) as persist_result:
        encoded = materialize(encode(blocks, grid))
        model = sample_seatings(materialize(count_pairs(encoded, grid)), grid, sampling)
        scorer = _Scorer(
            grid, sampling, model.n_tokens, model.n_words, model.root_totals
        )

        requests = map_encoded_blocks(encoded, grid, partial(_request_counts, grid))
        responses = receive(
            requests.union(model.parcels),
            grid.n_shards,
            partial(_serve_count_requests, sampling.n_samples),
        )
        scores = persist_result(
            map_cogroups(
                encoded, responses, blocks.count, scorer.score_block, _SCORES_SCHEMA
            )
        )
    perplexity = F.pow(10.0, -scores.score / scores.n_tokens)
    return scores.withColumn("perplexity", perplexity).withColumnRenamed(
        "doc_id", id_col
    )


def _request_counts(grid: Grid, block: EncodedBlock) -> pa.Table:
    pair_requests = block.pair_route.send(block.number, "pair", block.keys)
    return pa.concat_tables(
        [
            pair_requests,
            block.word_route.send(block.number, "word", grid.slots(block.vocabulary)),
        ]
    )


def _serve_count_requests(n_samples: int, inbox: Inbox) -> pa.Table:
    """Look up counts, plus table counts summed over all samples for bigrams and per-sample totals for words."""
    keys, counts = inbox.read("counts", 2)
    tables = counts * n_samples
    tables[counts > 1] = sum(
        inbox.read(f"tables {sample_idx}", 1)[0] for sample_idx in range(n_samples)
    )
    (requested_keys,) = inbox.read("pair", 1)
    indices = np.searchsorted(keys, requested_keys)
    indices[np.append(keys, -1)[indices] != requested_keys] = len(keys)
    pair_responses = inbox.answer(
        "pair", np.append(counts, 0)[indices], np.append(tables, 0)[indices]
    )

    totals = [
        values
        for sample_idx in range(n_samples)
        for values in inbox.read(f"totals {sample_idx}", 3)
    ]
    (slots,) = inbox.read("word", 1)
    word_responses = inbox.answer(
        "word",
        *(
            np.append(values, 0)[slots]
            for values in [inbox.read("words", 3)[0], *totals]
        ),
    )
    return pa.concat_tables([pair_responses, word_responses])


@dataclass(frozen=True)
class _Scorer:
    grid: Grid
    sampling: SamplingSettings
    n_tokens: int
    n_words: int
    root_totals: list[tuple[int, int]]

    def score_block(
        self, block_id: int, rows: pa.Table, responses: pa.Table
    ) -> pa.Table:
        block = EncodedBlock(self.grid, rows.to_pylist()[0])
        inbox = Inbox(block_id, responses)
        word_counts, *totals = block.word_route.match(inbox.read("word", 1))
        log_probabilities = np.log10(self._predict(block, inbox, word_counts, totals))
        unigram_log_probabilities = np.log10(
            (word_counts + 1) / (self.n_tokens + self.n_words + 1)
        )
        offsets = lengths_to_offsets(block.n_tokens)
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, mask=block.lacks_id > 0),
                "is_training": block.is_training > 0,
                "n_tokens": block.n_tokens,
                "n_known": segment_sums((word_counts > 0)[block.tokens], offsets),
                "train_tokens": np.full(len(block.doc_ids), self.n_tokens),
                "base_score": np.add.reduceat(
                    unigram_log_probabilities[block.tokens], offsets[:-1]
                ),
                "score": np.add.reduceat(
                    log_probabilities[block.pair_nos], offsets[:-1]
                ),
            }
        )

    def _predict(
        self, block: EncodedBlock, inbox: Inbox, word_counts: np.ndarray, totals: list
    ) -> np.ndarray:
        """Return each distinct bigram's probability, averaged over the samples.

        The probability is linear in the bigram's own table count, so the mean table count is sufficient.
        """
        counts, tables = block.pair_route.match(inbox.read("pair", 2))
        pair_stats = (
            counts,
            tables / self.sampling.n_samples,
            word_counts[block.contexts],
        )
        probabilities = np.zeros(len(counts))
        for sample_idx, root_totals in enumerate(self.root_totals):
            context_tables, *root_counts = totals[3 * sample_idx : 3 * sample_idx + 3]
            root_probabilities = self.sampling.root.predict(
                *root_counts, *root_totals, 1 / (self.n_words + 1)
            )
            probabilities += self.sampling.contexts.predict(
                *pair_stats,
                context_tables[block.contexts],
                root_probabilities[block.words],
            )
        return probabilities / self.sampling.n_samples
