"""PII detection by bootstrapping from seed values.

Values matched by strict rules are the seeds. Every identifier in the corpus is joined to the lexical patterns it
occurs in, forming a bipartite graph of patterns and instances. Each pass scores the patterns by their known
instances, then labels the remaining instances of the trusted patterns. The graph and all learned state stay in
Spark. Caller-provided seeds and trusted patterns are also matched against all other tokens in every text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from quarterbook.llm.arrays import records
from quarterbook.llm.pii_mentions import KINDS, find_all_mentions, extract_patterns
from quarterbook.llm.pii_words import clear_word_cache, key_hashes, find_word_mentions
from quarterbook.llm.sieve import Sieve
from quarterbook.llm.texts import (
    Columns,
    clean_text,
    join_to_documents,
    map_batches,
    row_key,
    iter_text_slices,
)
from quarterbook.llm.workers import prepare_workers
from quarterbook.operators.frames import salted_join
from quarterbook.sources.scratch import spill
from quarterbook.sources.tables import create_literal_table, union_by_name

_WORD_SLICE_BYTES = 3 * 2**20
_MENTION_FIELDS = {
    "row_key": "struct<doc_id: long, text_hash: long>",
    "start": "long",
    "end": "long",
    "kind": "string",
    "value": "string",
    "patterns": "array<string>",
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Pass limit and confidence settings for pattern bootstrapping.

    A pattern's confidence is the summed confidence of its instances of one kind, divided by the sum of one, its
    number of known instances of any kind, and a fraction of its number of unknown ones. An unknown instance
    penalizes a pattern that requires the seeds' shape (``shaped_doubt``) less than a wildcard pattern
    (``open_doubt``). An instance inherits the confidence of its best pattern, so confidence decays with every
    pass, which limits drift from the seeds.
    """

    passes: int = 3
    min_confidence: float = 0.7
    shaped_doubt: float = 0.02
    open_doubt: float = 0.25


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column with the PII found in each full ``text``, sorted by start and then in ``KINDS`` order.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``confidence`` and ``by_rule``. A value
    discovered by a pattern gets its seeds' kind with the suffix ``_like``, wherever it occurs in the corpus. So
    does a known value in a context where its rule does not match: only rule matches have one of the ``KINDS``.
    ``seeds`` (``kind``, ``value``) can supply additional known values of any kind. A null or empty text has no
    spans. Rows are joined on both ``doc_id`` and text, so ids may be duplicated or null; duplicates never count
    twice towards a pattern.

    Values are whole tokens or groups of digits, of any form and length. A token that does not look like an
    identifier (6 to 128 characters with a digit or "@") may be an ordinary word elsewhere. Unless it is a seed, it
    is reported only in the slot of a pattern that stays trusted after all such tokens there count against it.
    """
    mentions = spill(_extract_mentions(docs))
    if seeds is not None:
        seed_values = spill(
            seeds.dropna(subset=["kind", "value"])
            .select(col("value").cast("string"))
            .distinct()
        )
        word_mentions = spill(_extract_word_mentions(docs, seed_values).drop("keys"))
        mentions = mentions.unionByName(
            spill(
                salted_join(
                    word_mentions, seed_values, "value", "row_key", how="left_semi"
                )
            )
        )
    rule_matches = mentions.filter(col("kind").isNotNull())
    all_seeds = union_by_name(
        *[df.select("kind", "value") for df in (rule_matches, seeds) if df is not None]
    )
    known_values, trusted_patterns = learn_instances(mentions, all_seeds, bootstrap)

    unlabelled = mentions.filter(col("kind").isNull()).drop("kind", "patterns")
    is_custom_seed = (col("pass_no") == 0) & ~col("kind").isin(*KINDS)
    kind = when(is_custom_seed, col("kind")).otherwise(concat("kind", lit("_like")))
    discovered = salted_join(
        unlabelled, known_values.withColumn("kind", kind), "value", spread_by="row_key"
    )
    spans = rule_matches.select("row_key", _build_ranked_span(lit(1.0), True)).union(
        discovered.select("row_key", _build_ranked_span(col("confidence"), False))
    )
    if not trusted_patterns.isEmpty():
        word_mentions = _extract_word_mentions(docs, trusted_patterns.select("pattern"))
        slots = spill(
            word_mentions.select(
                "row_key", "start", "end", "value", explode("keys").alias("pattern")
            )
        )
        if seeds is not None:
            slots = spill(
                salted_join(
                    slots, seed_values, "value", spread_by="row_key", how="left_anti"
                )
            )
        spans = spans.union(_extract_slot_spans(slots, trusted_patterns, bootstrap))
    spans_by_doc = spans.groupBy("row_key").agg(
        sort_array(collect_set("ranked"))["span"].alias("spans")
    )
    return join_to_documents(docs, spans_by_doc).withColumn(
        "spans", coalesce("spans", array())
    )


def learn_instances(
    mentions: DataFrame,
    seeds: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Bootstrap from the seeds and return the known values and the trusted patterns.

    ``mentions`` has ``value`` and ``patterns`` columns. The first DataFrame lists every known ``value`` with its
    ``kind``, ``confidence``, and the ``pattern`` and ``pass_no`` that found it. Seeds have pass number 0 and a null
    pattern. The second lists each pass's trusted patterns: ``pattern``, ``kind``, and the ``support`` and
    ``weight`` of their instances.
    """
    edges = spill(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    known_values = spill(
        seeds.dropna(subset=["kind", "value"])
        .groupBy("value")
        .agg(F.min("kind").alias("kind"))
        .withColumns(
            {
                "confidence": lit(1.0),
                "pattern": lit(None).cast("string"),
                "pass_no": lit(0),
            }
        )
    )
    trusted_patterns = create_literal_table(
        mentions.sparkSession,
        [],
        "pattern string, kind string, support double, weight double",
    )
    for pass_no in range(1, bootstrap.passes + 1):
        labels = known_values.select("value", "kind", "confidence")
        labelled_edges = spill(
            salted_join(edges, labels, "value", spread_by="pattern", how="left")
        )
        unknown_edges = labelled_edges.filter(col("kind").isNull()).select(
            "value", "pattern"
        )
        patterns = spill(_select_trusted_patterns(labelled_edges, bootstrap))
        trusted_patterns = trusted_patterns.unionByName(patterns.drop("confidence"))
        candidates = salted_join(unknown_edges, patterns, "pattern", spread_by="value")
        best_matches = candidates.groupBy("value").agg(
            F.max(struct("confidence", "kind", "pattern")).alias("best")
        )
        new_values = spill(
            best_matches.select("value", "best.*", lit(pass_no).alias("pass_no"))
        )
        if new_values.isEmpty():
            break
        known_values = known_values.unionByName(new_values)
    return known_values, trusted_patterns


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with their kind, e.g. ``[EMAIL]``. Overlapping spans are merged."""
    prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    has_spans = array_size("spans") > 0
    return docs.withColumn(
        "text", coalesce(mask_texts(when(has_spans, clean_text()), "spans"), "text")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = [
                (
                    doc["row_key"],
                    *mention,
                    doc["text"][mention.start : mention.end],
                    extract_patterns(doc["text"], mention),
                )
                for doc in records(
                    [batch.filter(pc.match_substring_regex(batch["text"], "[0-9@]"))]
                )
                for mention in find_all_mentions(doc["text"])
            ]
            if rows:
                yield dict(zip(_MENTION_FIELDS, zip(*rows, strict=True), strict=True))

    return _scan_texts(docs, scan_batches, _MENTION_FIELDS)


def _extract_word_mentions(docs: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the tokens skipped by ``_extract_mentions`` whose value or patterns may be in ``lookup_keys``.

    The ``keys`` column lists those possible matches and can include false positives.
    """

    def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"hash": key_hashes(batch[0].to_pylist()).view("int64")}
            for batch in batches
        )

    key_filter = Sieve.of(
        map_batches(lookup_keys, hash_keys, "hash long"), words_per_hash=256
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(key_filter)
    fields = _MENTION_FIELDS | {"keys": "array<string>"}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], _WORD_SLICE_BYTES):
                row_keys = batch["row_key"][row_slice].to_pylist()
                rows = [
                    (row_keys[index], *mention, *rest)
                    for index, mention, *rest in find_word_mentions(
                        texts, broadcast_filter.value
                    )
                ]
                if rows:
                    yield dict(zip(fields, zip(*rows, strict=True), strict=True))
        clear_word_cache()

    return _scan_texts(docs, scan_batches, fields)


def _scan_texts(
    docs: DataFrame,
    scan_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    fields: dict[str, str],
) -> DataFrame:
    keyed_texts = docs.select(row_key().alias("row_key"), clean_text().alias("text"))
    return map_batches(
        keyed_texts,
        scan_batches,
        ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items()),
    )


def _select_trusted_patterns(
    labelled_edges: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    kind_stats = labelled_edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), count("*").alias("instances")
    )
    unknown_weight = when(
        col("pattern").contains("<*>"), bootstrap.open_doubt
    ).otherwise(bootstrap.shaped_doubt)
    weight = when(col("kind").isNull(), unknown_weight).otherwise(1.0)
    pattern_stats = kind_stats.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"),
        F.sum(weight * col("instances")).alias("weight"),
    )
    return _filter_by_confidence(
        pattern_stats.select("pattern", "best.kind", "best.support", "weight"),
        bootstrap,
    )


def _extract_slot_spans(
    slots: DataFrame, trusted_patterns: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return spans for slot words whose pattern stays trusted with each distinct word counted as an unknown instance."""
    word_counts = slots.groupBy("pattern").agg(count_distinct("value").alias("words"))
    weight = col("weight") + bootstrap.open_doubt * col("words")
    rescored = _filter_by_confidence(
        trusted_patterns.join(word_counts, "pattern").withColumn("weight", weight),
        bootstrap,
    )
    candidates = salted_join(
        slots,
        spill(rescored.select("pattern", "kind", "confidence")),
        "pattern",
        spread_by="row_key",
    )
    best_matches = candidates.groupBy("row_key", "start", "end").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    labelled_matches = best_matches.withColumn(
        "kind", concat("best.kind", lit("_like"))
    )
    return labelled_matches.select(
        "row_key", _build_ranked_span(col("best.confidence"), False)
    )


def _filter_by_confidence(patterns: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    # Round so that floating-point summation order cannot decide a tie.
    confidence = F.round(col("support") / (col("weight") + 1), 9)
    return patterns.withColumn("confidence", confidence).filter(
        col("confidence") >= bootstrap.min_confidence
    )


def _build_ranked_span(confidence: Column, by_rule: bool) -> Column:
    span = struct(
        "kind",
        "start",
        "end",
        confidence.alias("confidence"),
        lit(by_rule).alias("by_rule"),
    )
    rank = array_position(lit(list(KINDS)), col("kind"))
    return struct("start", rank.alias("rank"), span.alias("span")).alias("ranked")


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
