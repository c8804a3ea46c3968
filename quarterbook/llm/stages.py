"""Pipeline stages from raw documents to training sequences. Each takes the session, documents and corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from quarterbook.llm import (
    near_duplicates,
    packing,
    pii,
    quality,
    tokenization,
    toxicity,
)
from quarterbook.llm.corpus import held_out, read_corpus
from quarterbook.sources.scratch import spill

TOXICITY_FOLDS = 4
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the corpus's labelled documents, excluding the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out(TOXICITY_FOLDS))
    return toxicity.train_toxicity_model(
        read_corpus(spark, data_dir, "documents"), labels
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents classified as non-toxic, unchanged. Null text is scored as an empty string."""
    scored_df = toxicity.score_toxicity(
        _wrap_documents(docs), build_toxicity_model(spark, data_dir)
    )
    return scored_df.filter("predicted = 0").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents that pass the current quality policy, unchanged. Null and empty texts fail as too short."""
    return (
        quality.apply_policy(quality.build_ledger(_wrap_documents(docs)))
        .filter("kept")
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one unchanged row per group of near-duplicates or duplicate rows. Texts without words match no others."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact PII in all documents and recompute ``n_chars`` where the text changes. Null text stays null."""
    redacted_df = pii.redact(pii.detect_pii(_wrap_documents(docs)))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("document.n_chars"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(document.alias("document")).select("document.*")


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each input row and return one row per piece with its token ``ids``. Null text yields one end token."""
    encoded_df = tokenization.encode(
        docs.select("doc_id", "text"),
        tokenization.resolve_tokenizer_path(TRAINING_TOKENIZER),
    )
    return packing.split_into_pieces(encoded_df).select(
        "doc_id", "piece", "start", "length", "ids"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the pieces from ``tokenize_into_pieces`` with their ``ids`` and positions in the training sequences."""
    # Packing copies its rows, so join the token ids back afterwards to avoid copying them too.
    pieces = spill(
        tokenize_into_pieces(docs).withColumn(
            "piece_key", monotonically_increasing_id()
        )
    )
    placements = packing.pack(pieces.drop("ids")).select(
        "piece_key", "sequence_id", "offset"
    )
    return pieces.join(placements.hint("shuffle_hash"), "piece_key").drop("piece_key")


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``document``, so outputs cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
