"""Queries that run each corpus operator on a full table in a corpus directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from quarterbook.llm import (
    language,
    lm_scoring,
    near_duplicates,
    pii,
    quality,
    search,
    stages,
    tokenization,
    warc,
)
from quarterbook.llm.corpus import held_out, read_corpus
from quarterbook.llm.packing import pack
from quarterbook.llm.pii_mentions import KINDS
from quarterbook.llm.toxicity import score_toxicity
from quarterbook.sources.scratch import new_scratch_path

ROUND_TRIP_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th vector by quantized inner product, excluding self-matches."""
    vectors = search.quantize(read_corpus(spark, data_dir, "embeddings"))
    return search.search_top_k(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, exclude_own=True
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    path = tokenization.resolve_tokenizer_path(ROUND_TRIP_TOKENIZER)
    encoded_df = tokenization.encode(
        read_corpus(spark, data_dir, "documents"), path, and_decode=True
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, results under the base and current policies, and failure bits."""
    ledger = quality.build_ledger(read_corpus(spark, data_dir, "documents"))
    return quality.apply_policy(ledger).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        (~quality.BASE_POLICY.passes()).alias("base_failed"),
        *["kept", "failure_bits", "policy_version"],
    )


def quality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those that would be kept without it."""
    return quality.ablate_rules(
        quality.build_ledger(read_corpus(spark, data_dir, "documents"))
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC archives and read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    ]
    return warc.read_archives(spark, archive_dir).select(*columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and the CRC-32 of its token ids."""
    pieces = stages.tokenize_into_pieces(read_corpus(spark, data_dir, "documents"))
    return pack(
        pieces.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    scores = lm_scoring.score_texts(
        docs, lm_scoring.train_suffix_tree(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)))
    )
    return scores.select(
        "doc_id", held_out(LANGUAGE_MODEL_FOLDS), *scores.drop("doc_id").columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of 3/4 of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    scored_df = score_toxicity(docs, stages.build_toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", held_out(stages.TOXICITY_FOLDS), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts by kind and digest, plus all spans, including discovered ones."""
    pii_df = pii.detect_pii(read_corpus(spark, data_dir, "documents"))
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    counts = [_count_spans(kind, rule_spans).alias(f"n_{kind}") for kind in KINDS]
    digest = sha2(_format_spans(rule_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicates.group_near_duplicates(
        read_corpus(spark, data_dir, "documents")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on 3/4 of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.train_language_models(docs.filter(~held_out(LANGUAGE_FOLDS)))
    )
    return predictions.select(
        "doc_id", held_out(LANGUAGE_FOLDS), "lang_pred", "score", "code_bits"
    )


QUERIES = (
    nearest_vectors,
    token_round_trip,
    quality_verdicts,
    quality_ablation,
    archive_round_trip,
    packed_pieces,
    language_model_scores,
    toxicity_scores,
    personal_data,
    near_duplicate_groups,
    language_predictions,
)


def _count_spans(kind: str, spans: Column) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    span_strings = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(span_strings, ",")
