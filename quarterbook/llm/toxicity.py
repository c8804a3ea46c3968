"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark computes each n-gram's document frequency in toxic and non-toxic texts. The most discriminative n-grams
are selected as features, whose value is the log-count ratio when the n-gram is present. A logistic regression
then learns the weights; the scaling means that n-grams with the strongest ratios are regularized least.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    length,
    lit,
    log,
    pmod,
    xxhash64,
)

from quarterbook.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    from_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    count_pairs,
)
from quarterbook.llm.logistic import fit_logistic, sigmoid
from quarterbook.llm.texts import (
    Columns,
    Texts,
    clean_text,
    map_batches,
    iter_text_slices,
    with_text_fields,
)
from quarterbook.sources.scratch import spill

NGRAM_SIZES = range(3, 7)
HASH_BITS = 24
THRESHOLD = 0.3

# Treat ASCII punctuation as whitespace so that "word," and "word" produce the same n-grams.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_FEATURE_TYPE = np.uint16


@dataclass(frozen=True)
class NgramFeatures:
    """The hashed n-grams selected as features, with their log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def present_in(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the features present in each text and the offsets that delimit each text."""
        text_ids, feature_ids = _extract_distinct_ngrams(texts, self._numbers)
        return feature_ids - 1, np.searchsorted(text_ids, np.arange(len(texts) + 1))

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_lookup = np.zeros(2**HASH_BITS, _FEATURE_TYPE)
        feature_lookup[self.grams] = np.arange(len(self.grams)) + 1
        return feature_lookup


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over scaled features."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 4096,
    max_entries: int = 16_000_000,
    min_evidence: float = 6.63,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier on the full text of the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` documents are sampled by ID hash, which bounds the broadcast join that fetches their
    texts. The regression runs on the driver, on a subsample with up to about ``max_entries`` nonzero feature
    values. Feature selection keeps the top ``max_features`` n-grams with a G statistic of at least
    ``min_evidence`` (by default the 1% significance level). ``penalty`` is the L1 regularization strength.

    Null IDs and null labels are ignored. Duplicate IDs resolve to the maximum label and the maximum text.
    With no examples, or with only one class, all texts get the same score.
    """
    if max_features > np.iinfo(_FEATURE_TYPE).max:
        raise ValueError(
            f"At most {np.iinfo(_FEATURE_TYPE).max} features are supported."
        )
    examples = _sample_examples(docs, labels, max_examples)
    features = _select_features(examples, max_features, min_evidence)
    features_bc = docs.sparkSession.sparkContext.broadcast(features)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                feature_ids, offsets = features_bc.value.present_in(texts)
                yield {
                    "toxic": batch["toxic"][rows],
                    "numbers": to_binary_array(
                        feature_ids.astype(_FEATURE_TYPE), offsets
                    ),
                }

    vectors_df = spill(
        map_batches(examples, featurize, "toxic int, numbers binary")
        .groupBy("toxic", "numbers")
        .count()
    )
    num_entries = (
        vectors_df.agg(F.sum(length("numbers"))).first()[0] or 0
    ) // np.dtype(_FEATURE_TYPE).itemsize
    sampled_df = vectors_df.filter(
        pmod(xxhash64("numbers"), lit(num_entries + 1)) <= max_entries
    )
    table = sampled_df.toArrow().sort_by(
        [("toxic", "ascending"), ("numbers", "ascending")]
    )
    feature_ids, offsets = from_binary_array(
        table["numbers"].combine_chunks(), _FEATURE_TYPE
    )
    targets = table["toxic"].to_numpy()
    counts = table["count"].to_numpy()
    return ToxicityModel(
        features,
        *fit_logistic(feature_ids, offsets, features.ratios, targets, counts, penalty),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Rows are scored independently, without a shuffle. Null or empty text has no features, so its score depends
    only on the model's bias.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: Texts) -> Columns:
        clf = model_bc.value
        feature_ids, offsets = clf.features.present_in(texts)
        scores = sigmoid(
            clf.bias
            + segment_sums(
                (clf.weights * clf.features.ratios)[feature_ids], offsets, float
            )
        )
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_text_fields(docs, score_batch, "score double, predicted int")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    toxic = col("toxic").try_cast("int")
    valid_labels_df = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    matched_df = valid_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return spill(
        texts_df.groupBy("doc_id", "toxic")
        .agg(F.max(clean_text()).alias("text"))
        .drop("doc_id")
    )


def _select_features(
    examples: DataFrame, max_features: int, min_evidence: float
) -> NgramFeatures:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                text_ids, ngrams = _extract_distinct_ngrams(texts)
                ngrams, toxic, counts = count_pairs(
                    ngrams, batch["toxic"][rows].to_numpy()[text_ids]
                )
                yield {
                    "gram": ngrams,
                    "toxic": counts * toxic,
                    "harmless": counts * (1 - toxic),
                }

    classes = ("toxic", "harmless")
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in classes]
    counts_df = spill(
        map_batches(examples, count_ngrams, "gram int, toxic long, harmless long")
        .groupBy("gram")
        .agg(*sums)
    )
    totals = {
        name: total + 1 for name, total in counts_df.agg(*sums).first().asDict().items()
    }

    pooled_rate = (col("toxic") + col("harmless")) / sum(totals.values())
    g_terms = [
        col(name) * log(greatest(name, lit(1)) / (pooled_rate * totals[name]))
        for name in classes
    ]
    log_ratio = log((col("toxic") + 1) / totals["toxic"]) - log(
        (col("harmless") + 1) / totals["harmless"]
    )
    scored_df = counts_df.select(
        "gram", log_ratio.alias("ratio"), (2 * sum(g_terms)).alias("evidence")
    )
    top_df = (
        scored_df.filter(col("evidence") >= min_evidence)
        .orderBy(desc("evidence"), "gram")
        .limit(max_features)
    )
    table = top_df.toArrow()
    return NgramFeatures(table["gram"].to_numpy(), table["ratio"].to_numpy())


def _extract_distinct_ngrams(
    texts: Texts, feature_lookup: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs in ascending order.

    If given, ``feature_lookup`` maps n-gram hashes to feature IDs, and n-grams that map to 0 are dropped.
    """
    words = texts.translate(_WORD_BYTES).lower().words()
    ngrams, word_ids = _hash_word_ngrams(words.vocabulary)
    if feature_lookup is not None:
        ngrams = feature_lookup[ngrams]
        ngrams, word_ids = ngrams[ngrams > 0], word_ids[ngrams > 0]
    ngrams_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    text_ids, codes, _ = count_pairs(words.owners, words.codes)
    occurrences = ngrams[
        concat_ranges(sizes_to_offsets(ngrams_per_word)[codes], ngrams_per_word[codes])
    ]
    return count_pairs(np.repeat(text_ids, ngrams_per_word[codes]), occurrences)[:2]


def _hash_word_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of each lowercased, space-padded word, and the word index of each n-gram."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(vocabulary.cast(pa.string())), "", " "
    )
    code_points = np.frombuffer(
        from_binary_array(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    word_ids = sizes_to_segment_ids(lengths)
    remaining_chars = sizes_to_offsets(lengths)[word_ids + 1] - np.arange(
        len(code_points)
    )

    hashes = np.zeros(len(code_points), np.uint64)
    ngrams = np.empty((len(code_points), len(NGRAM_SIZES)), np.int32)
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes ^ np.roll(code_points, 1 - size)) * GOLDEN_RATIO
        if size in NGRAM_SIZES:
            ngrams[:, size - NGRAM_SIZES.start] = hashes >> np.uint64(64 - HASH_BITS)
    ngrams_per_position = np.clip(
        remaining_chars - NGRAM_SIZES.start + 1, 0, len(NGRAM_SIZES)
    )
    return ngrams[remaining_chars[:, None] >= np.array(NGRAM_SIZES)], np.repeat(
        word_ids, ngrams_per_position
    )
