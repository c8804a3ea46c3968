"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The frequent contexts (the trunk) are bounded in number and are broadcast. The vocabulary and the trunk's next-token
counts grow with the corpus, so they stay in Spark, sharded by token hash. The rarer contexts (the branches) also stay
in Spark, sharded by context hash. Each block of texts pre-aggregates its tokens and sends one packed message per shard.
This limits skew: even the most frequent word adds at most one entry per block and context to its shard.

Each token is shuffled with its preceding words, which takes several times the space of the texts. A large corpus is
therefore processed in sequential passes (waves), split by branch in training and by block in scoring. Each wave's
temporary files are released before the next one starts.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, explode, lit, shiftright

from quarterbook.llm.arrays import (
    locate,
    sizes_to_segment_ids,
    pack_arrays,
    records,
    find_run_offsets,
    argsort_pairs,
    count_pairs,
    unpack_arrays,
)
from quarterbook.llm.hash_tables import factorize_keys
from quarterbook.llm.sieve import Sieve
from quarterbook.llm.suffix_branches import Branches, Paths
from quarterbook.llm.suffix_tree import (
    EMPTY_CONTEXT,
    EMPTY_COUNTS,
    ROOT,
    ContextTree,
    Counts,
    Lexicon,
    Tokens,
)
from quarterbook.llm.texts import Columns, clean_text, map_batches, iter_text_slices
from quarterbook.sources.scratch import eager_shuffle_cleanup, spill, spilled
from quarterbook.sources.tables import union_by_name

BLOCK_BYTES = 12 * 2**20
WAVE_TOKENS = 2**23
MAX_WAVES = 4
LARGE_CORPUS_TOKENS = 2**28
LEXICON_WORDS = 2**18 - 1
_MERGE_ENTRIES = 2**20
_MEASURE_ENTRIES = 2**16
_BRANCH_FIELDS = "shard int, contexts array<long>, entries binary, states array<int>"

# Costs (-log10 of a probability) are shuffled as fixed-point integers, which also makes their sums order-independent.
_COST_UNIT = 2.0**-24


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model. ``counts`` has one row per ``shard``, with its packed ``entries`` for the trunk ``tree``.

    ``branches`` has at most one row per shard, with the hashes of its retained ``contexts`` and their packed
    ``entries``.
    """

    tree: ContextTree
    counts: DataFrame
    branches: DataFrame
    shards: int
    discount: float


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    trunk_share: float = 1e-5,
    min_count: int = 4,
    min_divergence: float = 4.0,
    discount: float = 0.9,
    shard_tokens: int = 2_000_000,
) -> SuffixTreeModel:
    """Train on the full ``text`` of every row, including duplicate rows. A null text counts as one end-of-text token.

    A context of up to ``max_depth`` tokens is a candidate if it occurs at least ``min_count`` times. It is retained,
    along with its suffixes, if its count times the Kullback-Leibler divergence from its parent reaches
    ``min_divergence`` nats. The divergence is a leave-one-out estimate, since the plain estimate makes every sparse
    context look informative. Contexts that precede at least ``trunk_share`` of all tokens are broadcast, which does
    not affect the scores. Each task evaluates the contexts of about ``shard_tokens`` tokens at a time.
    """
    spark = docs.sparkSession
    texts = docs.select(lit(None).alias("doc_id"), "text")
    with eager_shuffle_cleanup(spark), ExitStack() as stack:
        with spilled(_build_token_blocks(texts)) as blocks:
            tree = _find_trunk_contexts(blocks, max_depth, trunk_share, min_count)
            num_waves = _get_wave_count(tree.totals[ROOT])
            wave_branches = []
            num_shards = (
                math.ceil(tree.totals[ROOT] / num_waves / shard_tokens)
                + spark.sparkContext.defaultParallelism
            )
            counts = spill(_count_tokens(blocks, tree, num_shards))
            tree, divergences = _compute_trunk_stats(counts, tree, discount)
            tree = replace(tree, lexicon=_build_lexicon(counts, num_shards))
            for wave in range(num_waves):
                with spilled(
                    _build_candidate_paths(
                        blocks, tree, num_shards, min_count, wave, num_waves
                    )
                ) as paths:
                    retained = _grow_branches(
                        counts, paths, tree, num_shards, discount, min_divergence
                    )
                    wave_branches.append(stack.enter_context(spilled(retained)))
        branches = spill(_merge_branches(wave_branches, num_shards))
    is_retained = (tree.totals >= min_count) & (divergences >= min_divergence)
    is_retained[
        branches.select(explode("states")).distinct().toArrow()[0].to_numpy()
    ] = True
    branch_filter = Sieve.of(branches.select(explode("contexts")))
    tree = replace(
        tree, retained=tree.with_suffixes(is_retained), branch_sieve=branch_filter
    )
    return SuffixTreeModel(tree, counts, branches.drop("states"), num_shards, discount)


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return one row of scores per input row, even if its ``doc_id`` is duplicated or null.

    ``score`` is the log10 probability of the full ``text`` and its end-of-text token, with each token predicted from
    its longest retained context. ``base_score`` uses only the empty context. ``n_known`` is how many of the text's
    ``n_tokens`` were seen among the ``train_tokens`` training tokens. A model trained on no text treats every token
    as the unknown token, with probability 1.
    """
    spark = docs.sparkSession
    tree_bc = spark.sparkContext.broadcast(model.tree)
    with eager_shuffle_cleanup(spark), spilled(_build_token_blocks(docs)) as blocks:
        num_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        # In a large corpus, more tokens match a branch or are false positives of the branch filter.
        num_waves = _get_wave_count(num_tokens) * (
            2 if num_tokens > LARGE_CORPUS_TOKENS else 1
        )
        wave_id = (shiftright("block", 32) + col("block") % 2**32) % num_waves
        return union_by_name(
            *[
                spill(_score_blocks(blocks.filter(wave_id == i), model, tree_bc))
                for i in range(num_waves)
            ]
        )


def _get_wave_count(tokens: int) -> int:
    return min(max(math.ceil(tokens / WAVE_TOKENS), 1), MAX_WAVES)


def _build_token_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize the texts into blocks of packed ``tokens``, numbered by partition ID and position in the partition.

    Once materialized, the blocks are stable across task retries.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            (batch, *chunk)
            for batch in batches
            for chunk in iter_text_slices(batch["text"], BLOCK_BYTES)
        )
        for block, (batch, rows, texts) in enumerate(
            slices, TaskContext.get().partitionId() << 32
        ):
            tokens = Tokens.of(texts)
            doc_ids = batch["doc_id"][rows].to_pylist()
            yield {
                "block": [block],
                "doc_ids": [doc_ids],
                "n_tokens": [len(tokens.codes)],
                "tokens": [tokens.pack()],
            }
        # The worker is reused, so Arrow would otherwise hold the memory of the split texts through all later stages.
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
    return map_batches(
        texts, tokenize, "block long, doc_ids array<long>, n_tokens long, tokens binary"
    )


def _score_blocks(
    blocks: DataFrame, model: SuffixTreeModel, tree_bc: Broadcast
) -> DataFrame:
    """Score the texts in ``blocks``. ``tree_bc`` is the model's broadcast trunk."""
    num_shards = model.shards
    discount = model.discount

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in records(batches, step=1):
            yield _build_lookup_requests(
                row["block"],
                row["doc_ids"],
                Tokens.unpack(row["tokens"]),
                tree_bc.value,
                num_shards,
            )

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, messages in groupby(_iter_branch_records(batches), itemgetter("shard")):
            model_counts = EMPTY_COUNTS
            branches = Branches(EMPTY_COUNTS.tokens, EMPTY_COUNTS)
            for message in messages:
                if message["contexts"] is not None:
                    branches = _unpack_branches(message)
                    continue
                entries = Counts.unpack(message["entries"])
                if message["block"] is None:
                    model_counts = entries
                    continue
                message["entries"] = _lookup_costs(
                    entries, model_counts, tree_bc.value, discount
                )
                if message["paths"]:
                    weights = branches.weights(
                        Paths.unpack(tree_bc.value, message["paths"]),
                        tree_bc.value,
                        discount,
                    )
                    message["paths"] = _pack_floats(np.stack(weights, axis=1).ravel())
                yield {name: [value] for name, value in message.items()}

    def sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, responses in groupby(records(batches, step=1), itemgetter("block")):
            yield _compute_block_scores(list(responses), tree_bc.value)

    message_schema = "shard int, block long, entries binary, paths binary, owners binary, doc_ids array<long>"
    model_rows = model.counts.unionByName(model.branches, allowMissingColumns=True)
    messages = map_batches(blocks, build_requests, message_schema).unionByName(
        model_rows, allowMissingColumns=True
    )
    shuffled = messages.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", asc_nulls_first("block")
    )
    responses = map_batches(shuffled, score_requests, message_schema)
    score_schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_batches(
        responses.repartition("block").sortWithinPartitions("block", "shard"),
        sum_scores,
        score_schema,
    )


def _find_trunk_contexts(
    blocks: DataFrame, max_depth: int, trunk_share: float, min_count: int
) -> ContextTree:
    """Find a superset of the frequent contexts in one pass, with at most 2 / ``trunk_share`` contexts per depth.

    Each block emits the contexts whose local frequency is at least half of ``trunk_share``. The omitted counts of a
    context therefore sum to less than half of the threshold for a frequent context.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens in _iter_token_blocks(batches):
            levels = tokens.frequent_contexts(
                max_depth, trunk_share / 2 * len(tokens.codes)
            )
            for depth, (contexts, parents, _, counts) in enumerate(levels):
                yield {
                    "context": contexts.view(np.int64),
                    "parent": parents.view(np.int64),
                    "depth": np.full(len(counts), depth),
                    "count": counts,
                }

    schema = "context long, parent long, depth int, count long"
    block_counts = map_batches(blocks.select("tokens"), count_contexts, schema)
    with spilled(
        block_counts.groupBy("depth", "context", "parent").agg(
            F.sum("count").alias("count")
        )
    ) as aggregated:
        total_tokens = (
            aggregated.filter("depth = 0").agg(F.sum("count")).first()[0] or 0
        )
        threshold = (
            max(min_count, trunk_share * total_tokens) - trunk_share / 2 * total_tokens
        )
        table = (
            aggregated.filter((col("depth") > 0) & (col("count") >= threshold))
            .toArrow()
            .sort_by("context")
        )

    hashes = np.append(EMPTY_CONTEXT, table["context"].to_numpy().view(np.uint64))
    parents = np.append(EMPTY_CONTEXT, table["parent"].to_numpy().view(np.uint64))
    hash_order = np.argsort(hashes)
    return ContextTree(
        hashes,
        parents=hash_order[locate(hashes[hash_order], parents)],
        depths=np.append(0, table["depth"].to_numpy()),
        totals=np.append(total_tokens, table["count"].to_numpy()),
        kinds=np.zeros(len(hashes)),
        retained=np.ones(len(hashes), bool),
        max_depth=max_depth,
        lexicon=Lexicon(EMPTY_COUNTS.tokens),
    )


def _count_tokens(blocks: DataFrame, tree: ContextTree, num_shards: int) -> DataFrame:
    """Return the trunk's next-token counts as one row of packed ``entries`` per shard."""
    tree_bc = blocks.sparkSession.sparkContext.broadcast(tree)
    schema = "shard int, entries binary"

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens in _iter_token_blocks(batches):
            entries = count_pairs(tokens.codes, tree_bc.value.states(tokens))
            yield _build_shard_messages(
                Counts(tokens.vocabulary, *entries), {}, num_shards
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, messages in groupby(records(batches, step=1), itemgetter("shard")):
            parts, num_pending = [EMPTY_COUNTS], 0
            for message in messages:
                parts.append(Counts.unpack(message["entries"]))
                num_pending += len(parts[-1].counts)
                if num_pending > _MERGE_ENTRIES + len(parts[0].counts):
                    parts, num_pending = [Counts.merged(parts)], 0
            parts = [Counts.merged(parts)]
            yield {
                "shard": [shard],
                "entries": [parts.pop().with_suffixes(tree_bc.value).pack()],
            }

    shuffled = map_batches(
        blocks.select("tokens"), count_per_block, schema
    ).repartitionById(num_shards, "shard")
    return map_batches(shuffled.sortWithinPartitions("shard"), merge_counts, schema)


def _compute_trunk_stats(
    counts: DataFrame, tree: ContextTree, discount: float
) -> tuple[ContextTree, np.ndarray]:
    """Return the trunk with exact ``totals`` and ``kinds``, and each context's divergence from its parent."""

    def measure_counts(shard: Counts, _: ContextTree) -> dict[str, np.ndarray]:
        return {"totals": shard.counts, "kinds": np.ones(len(shard.counts))}

    def measure_divergence(shard: Counts, tree: ContextTree) -> dict[str, np.ndarray]:
        context_probs = shard.probability(
            tree, shard.token_of, shard.contexts, discount, leave_out=1
        )
        parent_probs = shard.probability(
            tree, shard.token_of, tree.parents[shard.contexts], discount, leave_out=1
        )
        return {"divergence": shard.counts * np.log(context_probs / parent_probs)}

    tree = replace(tree, **_sum_by_context(counts, tree, measure_counts))
    return tree, _sum_by_context(counts, tree, measure_divergence)["divergence"]


def _build_lexicon(counts: DataFrame, num_shards: int) -> Lexicon:
    """Build a dictionary encoding for about ``LEXICON_WORDS`` frequent words, regardless of corpus size.

    All other words are serialized as their full hash. Words are sharded by hash, so every shard holds an equal share
    of the most frequent ones.
    """
    words_per_shard = max(LEXICON_WORDS // num_shards, 1)

    def select_top_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in records(batches, step=1):
            shard = Counts.unpack(row["entries"])
            totals = shard.root_count(np.arange(len(shard.tokens)))
            top_indices = np.argsort(-totals, kind="stable")[:words_per_shard]
            yield {
                "word": shard.tokens[top_indices].view(np.int64),
                "count": totals[top_indices],
            }

    table = map_batches(counts, select_top_words, "word long, count long").toArrow()
    return Lexicon(
        table.sort_by([("count", "descending"), ("word", "ascending")])["word"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_candidate_paths(
    blocks: DataFrame,
    tree: ContextTree,
    num_shards: int,
    min_count: int,
    wave: int,
    num_waves: int,
) -> DataFrame:
    """Return each shard's candidate ``paths`` for one wave, with their trunk lookups in ``asked`` and ``entries``.

    Contexts are assigned to waves by their last word. All contexts of a branch share that word, so no branch is split
    across waves.
    """
    tree_bc = blocks.sparkSession.sparkContext.broadcast(tree)
    schema = "shard int, paths binary"

    def extract_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tokens in _iter_token_blocks(batches):
            indices = np.flatnonzero(
                np.roll((tokens.vocabulary % num_waves == wave).take(tokens.codes), 1)
            )
            packed, _ = Paths.by_shard(
                tokens,
                indices,
                tree_bc.value.states(tokens, indices),
                tree_bc.value,
                num_shards,
            )
            yield {"shard": list(packed), "paths": list(packed.values())}

    def merge_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, messages in groupby(records(batches, step=1), itemgetter("shard")):
            candidates = Paths.unpack(
                tree_bc.value, *map(itemgetter("paths"), messages)
            ).tested(tree_bc.value, min_count)
            (lookups, entries), paths = candidates.trunk_counts(
                tree_bc.value
            ), candidates.pack(tree_bc.value)
            yield {
                "shard": [shard],
                "paths": [paths],
                "asked": [lookups.pack()],
                "entries": [pack_arrays(entries)],
            }

    shuffled = map_batches(
        blocks.select("tokens"), extract_paths, schema
    ).repartitionById(num_shards, "shard")
    return map_batches(
        shuffled.sortWithinPartitions("shard"),
        merge_paths,
        f"{schema}, asked binary, entries binary",
    )


def _grow_branches(
    counts: DataFrame,
    candidates: DataFrame,
    tree: ContextTree,
    num_shards: int,
    discount: float,
    min_divergence: float,
) -> DataFrame:
    """Return each shard's retained branches and the trunk ``states`` that they extend.

    Branches are evaluated against trunk probabilities, which are first looked up in the shards that hold the tokens.
    """
    tree_bc = counts.sparkSession.sparkContext.broadcast(tree)
    schema = "shard int, sender int, body binary"

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in records(batches, step=1):
            parts = _split_by_shard(Counts.unpack(row["asked"]), num_shards)
            bodies = [part.pack() for part in parts.values()]
            yield {
                "shard": list(parts),
                "sender": [row["shard"]] * len(parts),
                "body": bodies,
            }

    def lookup_probs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, messages in groupby(records(batches, step=1), itemgetter("shard")):
            model_counts = Counts.unpack(next(messages)["entries"])
            for message in messages:
                request = Counts.unpack(message["body"])
                token_ids = locate(model_counts.tokens, request.tokens)[
                    request.token_of
                ]
                probs = model_counts.probability(
                    tree_bc.value, token_ids, request.contexts, discount, leave_out=1
                )
                yield {
                    "shard": [message["sender"]],
                    "sender": [shard],
                    "body": [probs.tobytes()],
                }

    def build_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, messages in groupby(records(batches, step=1), itemgetter("shard")):
            shard_row = next(messages)
            paths, [entries] = Paths.unpack(
                tree_bc.value, shard_row["paths"]
            ), unpack_arrays(shard_row["entries"])
            trunk_probs = np.frombuffer(
                b"".join(message["body"] for message in messages)
            )
            paths = paths.retained(
                tree_bc.value, entries, trunk_probs, discount, min_divergence
            )
            if len(paths.tokens):
                yield _pack_branches(
                    shard, Branches.of(paths, tree_bc.value), paths.states
                )

    def colocate(messages: DataFrame, shard_rows: DataFrame) -> DataFrame:
        partitioned = messages.unionByName(
            shard_rows, allowMissingColumns=True
        ).repartitionById(num_shards, "shard")
        return partitioned.sortWithinPartitions("shard", asc_nulls_first("sender"))

    responses = map_batches(
        colocate(
            map_batches(candidates.select("shard", "asked"), build_requests, schema),
            counts,
        ),
        lookup_probs,
        schema,
    )
    return map_batches(
        colocate(responses, candidates.drop("asked")), build_branches, _BRANCH_FIELDS
    )


def _merge_branches(wave_branches: list[DataFrame], num_shards: int) -> DataFrame:
    """Merge the branches from all waves into one row per shard."""

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, rows in groupby(_iter_branch_records(batches), itemgetter("shard")):
            parts, states = zip(
                *[(_unpack_branches(row), row["states"]) for row in rows], strict=True
            )
            yield _pack_branches(
                shard, Branches.merged(list(parts)), np.concatenate(states)
            )

    if len(wave_branches) == 1:
        return wave_branches[0]
    shuffled = (
        union_by_name(*wave_branches)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard")
    )
    return map_batches(shuffled, merge_shards, _BRANCH_FIELDS)


def _pack_branches(shard: int, branches: Branches, states: np.ndarray) -> Columns:
    return {
        "shard": [shard],
        "contexts": [branches.hashes.view(np.int64)],
        "entries": [branches.counts.pack()],
        "states": [np.unique(states)],
    }


def _iter_branch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows like ``records``, but keep the large ``contexts`` list as an Arrow array (``None`` if null)."""
    for batch in batches:
        for row, contexts in zip(
            records([batch.drop_columns("contexts")], step=1),
            batch["contexts"],
            strict=True,
        ):
            yield row | {"contexts": contexts.values if contexts.is_valid else None}


def _unpack_branches(row: dict) -> Branches:
    return Branches(
        row["contexts"].to_numpy().view(np.uint64), Counts.unpack(row["entries"])
    )


def _sum_by_context(
    counts: DataFrame,
    tree: ContextTree,
    measure: Callable[[Counts, ContextTree], Columns],
) -> dict[str, np.ndarray]:
    """Sum the named per-entry metrics returned by ``measure(shard, tree)`` by context, across all shards."""
    tree_bc = counts.sparkSession.sparkContext.broadcast(tree)
    names = list(measure(EMPTY_COUNTS, tree))

    def sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in records(batches, step=1):
            shard = Counts.unpack(row["entries"])
            contexts, inverse = factorize_keys(shard.contexts)
            chunk_offsets = np.append(
                np.unique(shard.token_of[::_MEASURE_ENTRIES]), len(shard.tokens)
            )
            parts = [
                measure(shard.between(start, end), tree_bc.value)
                for start, end in pairwise(chunk_offsets)
            ]
            sums = {
                name: np.bincount(
                    inverse, np.concatenate([part[name] for part in parts])
                )
                for name in names
            }
            yield {"context": contexts, **sums}

    partial_sums = map_batches(
        counts,
        sum_shards,
        ", ".join(["context int", *[f"{name} double" for name in names]]),
    )
    table = (
        partial_sums.groupBy("context")
        .agg(*[F.sum(name).alias(name) for name in names])
        .toArrow()
    )
    return {
        name: np.bincount(
            table["context"].to_numpy(), table[name].to_numpy(), len(tree.hashes)
        )
        for name in names
    }


def _iter_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    return (Tokens.unpack(row["tokens"]) for row in records(batches, step=1))


def _count_block_tokens(
    tokens: Tokens, states: np.ndarray
) -> tuple[Counts, np.ndarray]:
    """Return a block's token counts in their longest contexts, and the indices that sort its occurrences by entry."""
    order, offsets = argsort_pairs(tokens.codes, states)
    first_idx = order[offsets[:-1]]
    return (
        Counts(
            tokens.vocabulary,
            tokens.codes.take(first_idx),
            states.take(first_idx),
            np.diff(offsets),
        ),
        order,
    )


def _split_by_shard(counts: Counts, num_shards: int) -> dict[int, Counts]:
    """Range-partition ``counts`` by token hash, so that each shard is a contiguous slice."""
    shard_ids = (counts.tokens >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(
        32
    )
    return {
        int(shard_ids[start]): counts.between(start, end)
        for start, end in pairwise(find_run_offsets(shard_ids))
    }


def _build_shard_messages(
    counts: Counts, paths: dict[int, bytes], num_shards: int
) -> dict[str, list]:
    parts = _split_by_shard(counts, num_shards)
    target_shards = sorted(parts.keys() | paths.keys())
    return {
        "shard": target_shards,
        "entries": [parts.get(shard, EMPTY_COUNTS).pack() for shard in target_shards],
        "paths": [paths.get(shard) for shard in target_shards],
    }


def _build_lookup_requests(
    block: int,
    doc_ids: list[int | None],
    tokens: Tokens,
    tree: ContextTree,
    num_shards: int,
) -> Columns:
    """Build a block's lookup requests for the shards that hold its tokens and branches.

    The mapping from occurrences to texts is needed only to aggregate the responses. It is attached to a single request,
    chosen by hashing the block ID, so that a frequent word's shard does not receive all of its occurrences.
    """
    states = tree.states(tokens)
    paths, path_positions = Paths.by_shard(
        tokens, np.arange(len(states)), states, tree, num_shards
    )
    counts, order = _count_block_tokens(tokens, states)
    text_ids = sizes_to_segment_ids(tokens.counts).astype(np.int32)
    entry_ids = np.empty(len(order), np.int32)
    entry_ids[order] = sizes_to_segment_ids(counts.counts).astype(np.int32)
    metadata = pack_arrays(
        text_ids.take(order),
        entry_ids.take(path_positions),
        text_ids.take(path_positions),
    )
    messages = _build_shard_messages(counts, paths, num_shards)
    target_shards = messages["shard"]
    metadata_shard = target_shards[hash((block, num_shards)) % len(target_shards)]
    return messages | {
        "block": [block] * len(target_shards),
        "owners": [
            metadata if shard == metadata_shard else None for shard in target_shards
        ],
        "doc_ids": [
            doc_ids if shard == metadata_shard else None for shard in target_shards
        ],
    }


def _pack_floats(values: np.ndarray) -> bytes:
    return pack_arrays(*factorize_keys(values.view(np.uint64)))


def _unpack_floats(packed: bytes) -> np.ndarray:
    unique_values, inverse = unpack_arrays(packed)
    return unique_values.view(float)[inverse]


def _lookup_costs(
    asked: Counts, model_counts: Counts, tree: ContextTree, discount: float
) -> bytes:
    token_ids = locate(model_counts.tokens, asked.tokens)
    probs = model_counts.probability(
        tree, token_ids[asked.token_of], asked.contexts, discount
    )
    costs = np.rint(-np.log10(probs) / _COST_UNIT).astype(np.int64)
    return pack_arrays(
        model_counts.root_count(token_ids),
        np.bincount(asked.token_of),
        costs,
        asked.counts,
    )


def _compute_block_scores(responses: list[dict], tree: ContextTree) -> Columns:
    metadata = next(response for response in responses if response["doc_ids"])
    doc_ids, [text_ids, path_entry_ids, path_text_ids] = metadata[
        "doc_ids"
    ], unpack_arrays(metadata["owners"])
    parts = (unpack_arrays(response["entries"]) for response in responses)
    train_counts, entries_per_token, costs, entry_counts = map(
        np.concatenate, zip(*parts, strict=True)
    )
    base_scores = np.log10(
        (train_counts + 1) / (tree.totals[ROOT] + tree.kinds[ROOT] + 1)
    )
    weights = [
        _unpack_floats(response["paths"]) for response in responses if response["paths"]
    ]
    branch_probs, backoff_weights = (
        np.concatenate([np.zeros(0), *weights]).reshape(-1, 2).T
    )
    trunk_costs = costs[path_entry_ids]
    branch_costs = np.rint(
        -np.log10(branch_probs + backoff_weights * 10 ** (-trunk_costs * _COST_UNIT))
        / _COST_UNIT
    )
    cost_reduction = np.bincount(
        path_text_ids, trunk_costs - branch_costs, len(doc_ids)
    )

    def sum_by_text(entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, np.repeat(entry_values, entry_counts))

    return {
        "doc_id": doc_ids,
        "n_tokens": np.bincount(text_ids),
        "n_known": sum_by_text(np.repeat(train_counts > 0, entries_per_token)).astype(
            np.int64
        ),
        "train_tokens": np.full(len(doc_ids), int(tree.totals[ROOT])),
        "base_score": sum_by_text(np.repeat(base_scores, entries_per_token)),
        "score": (sum_by_text(-costs) + cost_reduction) * _COST_UNIT,
    }
