"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, after
one escape from every longer context (method C, with exclusion). The statistics are frozen after training, so a text's
code length is exact and independent of any other text. The predicted language is the one with the shortest code.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from quarterbook.llm.arrays import (
    sizes_to_offsets,
    factorize,
    to_list_array,
    locate,
    sizes_to_segment_ids,
    pack_arrays,
    find_run_offsets,
    segment_sums,
    take,
    count_values,
    count_pairs,
    unpack_arrays,
)
from quarterbook.llm.texts import (
    Columns,
    Texts,
    clean_text,
    map_batches,
    quoted,
    iter_text_slices,
    with_text_fields,
)
from quarterbook.llm.workers import prepare_workers
from quarterbook.sources.scratch import spill

UNDETERMINED = "und"
MAX_ORDER = 6
WINDOW_BYTES = 3 * 2**20
_PREDICTION_FIELDS = "lang_pred string, score double, code_bits double"

# An n-gram packs a byte (lowest 8 bits) and the preceding bytes, nearest first. Texts are left-padded with 0xFF, which
# is invalid UTF-8. Shifting an n-gram right by 8 gives its context, and masking it gives a lower-order n-gram.
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class _TreeLevel:
    """All contexts of one length and the n-grams observed in them, both sorted in ascending order."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    excluded: (
        np.ndarray
    )  # Total count of each context's symbols in the next shorter context.


class ContextTree:
    """Frozen PPM statistics for one language."""

    def __init__(self, depths: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self._levels: list[_TreeLevel] = []
        for depth in range(depths.max() + 1):
            rows = np.flatnonzero(depths == depth)
            rows = rows[np.argsort(grams[rows])]
            contexts, symbols = count_values(grams[rows] >> 8)
            starts = np.cumsum(symbols) - symbols
            if depth:
                parent_level = self._levels[-1]
                parent_counts = parent_level.counts[
                    locate(parent_level.grams, grams[rows] & _ngram_mask(depth - 1))
                ]
            else:
                parent_counts = np.ones(len(rows), np.int64)
            totals = np.add.reduceat(counts[rows], starts)
            excluded = np.add.reduceat(parent_counts, starts)
            self._levels.append(
                _TreeLevel(
                    grams[rows], counts[rows], contexts, totals, symbols, excluded
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. The final fallback (order -1) is uniform."""
        probabilities = np.ones(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = grams[pending] & _ngram_mask(depth)
            context_idx = locate(level.contexts, suffixes >> 8)
            count = take(level.counts, locate(level.grams, suffixes))
            escapes = level.symbols[context_idx] % _ALPHABET_SIZE
            denominator = level.totals[context_idx] + escapes - excluded
            numerator = np.where(count > 0, count, escapes)
            probabilities[pending] *= np.divide(
                numerator,
                denominator,
                out=np.ones(len(pending)),
                where=context_idx >= 0,
            )
            pending = pending[count == 0]
            excluded = take(level.excluded, context_idx[count == 0])
        probabilities[pending] /= _ALPHABET_SIZE - excluded
        return -np.log2(probabilities)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, in alphabetical order, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_ngram_batches(texts, self.order):
            unique_grams, inverse = factorize(grams)
            for column, tree in enumerate(self.trees.values()):
                lengths[:, column] += segment_sums(
                    tree.code_lengths(unique_grams)[inverse], offsets, float
                )
        return lengths


@dataclass(frozen=True)
class ShardedModels:
    """Models too large to broadcast. Each ``table`` row holds the packed ``entries`` for one ``shard``'s n-grams."""

    order: int
    languages: list[str]
    shards: int
    table: DataFrame


def train_language_models(
    docs: DataFrame, order: int = 3, max_entries: int = 5_000_000
) -> LanguageModels | ShardedModels:
    """Train one model per language on the full ``text`` of rows with a non-null ``lang``, including duplicate rows.

    Rare n-grams are not pruned. Models with more than ``max_entries`` entries in total stay in Spark, sharded by
    context. Sharded models give the same code lengths but require a shuffle.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for window, _ in _iter_ngram_batches(
                    Texts.of(batch["text"].filter(pc.equal(batch["lang"], lang))), order
                ):
                    grams, counts = count_values(window)
                    yield {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }

    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), clean_text().alias("text")
    )
    total_count = F.sum("count").alias("count")
    partial_counts = map_batches(
        labelled, count_ngrams, "lang string, gram long, count long"
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(total_count)
    suffixes = posexplode(
        array(
            *[col("gram").bitwiseAND(_ngram_mask(depth)) for depth in range(order + 1)]
        )
    )
    suffix_counts = max_order_counts.select(
        "lang", "count", suffixes.alias("depth", "gram")
    )
    entries = spill(suffix_counts.groupBy("lang", "depth", "gram").agg(total_count))
    languages = sorted(row.lang for row in entries.select("lang").distinct().collect())
    num_entries = entries.count()
    if num_entries <= max_entries:
        return LanguageModels(
            order,
            _build_trees(languages, *_entries_to_arrays(entries.toArrow(), languages)),
        )

    def pack_shard(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": group["shard"][:1],
                "entries": [pack_arrays(*_entries_to_arrays(group, languages))],
            }
        )

    prepare_workers(docs.sparkSession)
    num_shards = 4 * num_entries // max_entries | 1
    context_shard = array(
        (shiftright("gram", 8).bitwiseAND(_ngram_mask(1)) % num_shards).cast("int")
    )
    target_shards = when(col("depth") >= 2, context_shard).otherwise(
        sequence(lit(0), lit(num_shards - 1))
    )
    by_shard = entries.withColumn("shard", explode(target_shards)).groupBy("shard")
    table = spill(by_shard.applyInArrow(pack_shard, "shard int, entries binary"))
    return ShardedModels(order, languages, num_shards, table)


def identify_languages(
    docs: DataFrame, models: LanguageModels | ShardedModels
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under equal priors, and its code length ``code_bits``.

    Predictions use only the ``text`` column, without truncation. Ties are broken alphabetically. Texts that are null
    or contain no letters, and all texts if the models are empty, get ``und`` with score 0 and a null code length.
    """
    if isinstance(models, ShardedModels):
        return _identify_languages_sharded(docs, models)
    models_bc = docs.sparkSession.sparkContext.broadcast(models)

    def predict(texts: Texts) -> Columns:
        languages = list(models_bc.value.trees)
        bits = (
            models_bc.value.code_lengths(texts)
            if languages
            else np.zeros((len(texts), 1))
        )
        has_letter = pc.match_substring_regex(texts.arrow(), r"\pL").to_numpy(
            zero_copy_only=False
        )
        return _build_predictions(languages, bits, has_letter & bool(languages))

    return with_text_fields(docs, predict, _PREDICTION_FIELDS, WINDOW_BYTES)


def _identify_languages_sharded(docs: DataFrame, models: ShardedModels) -> DataFrame:
    """Partition each distinct text's n-grams by their two nearest context bytes, and sum the per-shard code lengths."""
    order = models.order
    languages = models.languages
    num_shards = models.shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in (
            batch.filter(pc.match_substring_regex(batch["text"], r"\pL"))
            for batch in batches
        ):
            for rows, texts in iter_text_slices(batch["text"], WINDOW_BYTES):
                for grams, offsets in _iter_ngram_batches(texts, order):
                    unique_grams, gram_ids = factorize(grams)
                    text_ids, gram_ids, counts = count_pairs(
                        sizes_to_segment_ids(np.diff(offsets)), gram_ids
                    )
                    shard_ids = (
                        unique_grams[gram_ids] >> 8 & _ngram_mask(1)
                    ) % num_shards
                    shard_order = np.argsort(shard_ids, kind="stable")
                    run_offsets = find_run_offsets(
                        shard_ids[shard_order], text_ids[shard_order]
                    )
                    yield {
                        "shard": shard_ids[shard_order[run_offsets[:-1]]],
                        "digest": batch["digest"][rows].take(
                            text_ids[shard_order[run_offsets[:-1]]]
                        ),
                        "grams": to_list_array(
                            unique_grams[gram_ids[shard_order]], run_offsets
                        ),
                        "counts": to_list_array(counts[shard_order], run_offsets),
                    }

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trees = {}
        for batch in batches:
            for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy())):
                group = batch.slice(start, end - start)
                if group["entries"][0].is_valid:
                    trees, group = _build_trees(
                        languages, *unpack_arrays(group["entries"][0].as_py())
                    ), group.slice(1)
                if len(group):
                    unique_grams, inverse = factorize(
                        group["grams"].flatten().to_numpy()
                    )
                    counts = group["counts"].flatten().to_numpy()
                    offsets = sizes_to_offsets(
                        group["counts"].value_lengths().to_numpy()
                    )
                    costs = (
                        tree.code_lengths(unique_grams)[inverse] * counts
                        for tree in trees.values()
                    )
                    bits = np.stack(
                        [segment_sums(cost, offsets, float) for cost in costs], axis=1
                    )
                    yield {"digest": group["digest"], "bits": bits.tolist()}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            partial_bits = (
                batch["parts"]
                .flatten()
                .flatten()
                .to_numpy()
                .reshape(-1, len(languages))
            )
            bits = np.add.reduceat(
                partial_bits,
                sizes_to_offsets(batch["parts"].value_lengths().to_numpy())[:-1],
            )
            yield {
                "digest": batch["digest"],
                **_build_predictions(languages, bits, np.ones(len(bits), bool)),
            }

    digest = unhex(sha2(clean_text(), 256)).alias("digest")
    texts = docs.select(digest, clean_text().alias("text")).distinct()
    requests = map_batches(
        texts,
        build_requests,
        "shard int, digest binary, grams array<long>, counts array<long>",
    )
    partitioned = requests.unionByName(
        models.table, allowMissingColumns=True
    ).repartitionById(num_shards, "shard")
    sorted_rows = partitioned.sortWithinPartitions("shard", asc_nulls_first("digest"))
    responses = map_batches(
        sorted_rows, score_requests, "digest binary, bits array<double>"
    )
    # Sort the partial sums so that floating-point summation order cannot affect tie-breaking.
    bits_by_text = responses.groupBy("digest").agg(
        sort_array(collect_list("bits")).alias("parts")
    )
    predictions = map_batches(
        bits_by_text, predict, f"digest binary, {_PREDICTION_FIELDS}"
    )

    prediction_cols = predictions.drop("digest").columns
    passthrough = struct(
        *[quoted(name) for name in docs.columns if name.lower() not in prediction_cols]
    )
    joined = docs.select(digest, passthrough.alias("document")).join(
        predictions, "digest", "left"
    )
    return joined.fillna({"lang_pred": UNDETERMINED, "score": 0.0}).select(
        "document.*", *prediction_cols
    )


def _entries_to_arrays(entries: pa.Table, languages: list[str]) -> list[np.ndarray]:
    lang_ids = pc.index_in(entries["lang"], pa.array(languages, entries["lang"].type))
    return [
        column.to_numpy()
        for column in (lang_ids, entries["depth"], entries["gram"], entries["count"])
    ]


def _build_trees(
    languages: list[str], lang_ids: np.ndarray, *entries: np.ndarray
) -> dict[str, ContextTree]:
    return {
        lang: ContextTree(*[column[lang_ids == i] for column in entries])
        for i, lang in enumerate(languages)
    }


def _build_predictions(
    languages: list[str], bits: np.ndarray, has_prediction: np.ndarray
) -> Columns:
    min_bits = bits.min(axis=1)
    return {
        "lang_pred": np.array([*languages, UNDETERMINED], object)[
            np.where(has_prediction, bits.argmin(axis=1), -1)
        ],
        "score": has_prediction / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "code_bits": pa.array(min_bits, mask=~has_prediction),
    }


def _ngram_mask(depth: int) -> int:
    return _ALPHABET_SIZE ** (depth + 1) - 1


def _iter_ngram_batches(
    texts: Texts, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(n-grams, text offsets)`` in batches whose size is bounded regardless of text length."""
    for start in range(0, len(texts.data), WINDOW_BYTES):
        context_start = max(start - order, 0)
        end = start + WINDOW_BYTES
        window = Texts(
            texts.data[context_start:end],
            np.clip(texts.bounds, context_start, end) - context_start,
        )
        yield _extract_ngrams(window, order)[start - context_start :], np.clip(
            texts.bounds, start, end
        ) - start


def _extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte by reading the data as overlapping big-endian integers."""
    padded = np.concatenate([np.zeros(7, np.uint8), texts.data])
    grams = np.ndarray(len(texts.data), ">i8", padded, strides=(1,)) & _ngram_mask(
        order
    )
    starts = texts.bounds[:-1]
    lengths = np.diff(texts.bounds)
    for position in range(order):
        grams[starts[lengths > position] + position] |= _ngram_mask(
            order
        ) - _ngram_mask(position)
    return grams
