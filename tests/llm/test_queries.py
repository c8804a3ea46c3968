"""Check corpus queries on sample and edge-case data against SQL, reference implementations and held-out labels."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from quarterbook.llm import queries, stages
from quarterbook.llm.corpus import TABLES
from quarterbook.llm.expected import get_reference_statements
from quarterbook.llm.tokenization import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.awkward import write_edge_case_corpus
from tests.llm.samples import index_by_id, split_lowercase_words
from tests.llm.test_packing import get_contiguous_loads
from tests.llm.test_pii import REFERENCE_RULES, reference_pii_spans


@pytest.fixture(scope="module", params=["awkward", "sample"])
def corpus(request, spark, sample_data, tmp_path_factory):
    return (
        sample_data
        if request.param == "sample"
        else write_edge_case_corpus(spark, tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def docs(corpus):
    return read_documents(corpus)


def read_documents(corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row | {"text": row["text"] or ""} for row in rows}


def is_held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 2


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("name", sorted(get_reference_statements()))
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table, pq.read_table(f"{corpus}/{table}.parquet"))
        expected = connection.sql(get_reference_statements()[name]).to_arrow_table()
    actual = getattr(queries, name)(spark, corpus).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_token_digests_match_hf_tokenizer(spark, corpus, docs):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(queries.ROUND_TRIP_TOKENIZER)
    )
    expected = []
    for doc_id, doc in docs.items():
        ids = hf_tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = hf_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(decoded.encode()))
        )
    assert_same_rows(queries.token_round_trip(spark, corpus), expected)


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, corpus, docs
):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(stages.TRAINING_TOKENIZER)
    )
    expected = []
    for doc_id, doc in docs.items():
        ids = np.array(
            [*hf_tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = queries.packed_pieces(spark, corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(loads) <= 2048 and len(loads) <= 1.005 * math.ceil(sum(loads) / 2048)


def test_unigram_baseline_is_exact_and_tree_model_outperforms_it_on_held_out_texts(
    spark, corpus, docs
):
    tokens_by_doc = {
        doc_id: [*split_lowercase_words(doc["text"]), None]
        for doc_id, doc in docs.items()
    }
    counts = Counter(
        token
        for doc_id in docs
        if not is_held_out(doc_id, 7)
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    rows = index_by_id(queries.language_model_scores(spark, corpus))
    for doc_id, tokens in tokens_by_doc.items():
        assert rows[doc_id][1:5] == (
            is_held_out(doc_id, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert rows[doc_id].base_score == pytest.approx(base_score, rel=1e-12)
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0


def test_toxicity_recall_and_false_positive_rate_on_held_out_docs(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(row.held_out == is_held_out(row.doc_id, 4) for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_rule_spans_match_reference_and_are_included_in_output_spans(
    spark, corpus, docs
):
    rows = index_by_id(queries.personal_data(spark, corpus))
    for doc_id, doc in docs.items():
        matches = sorted(reference_pii_spans(doc["text"]), key=lambda match: match[0])
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in matches]
        counts = [
            sum(match[2] == kind for match in matches) for kind in REFERENCE_RULES
        ]
        assert rows[doc_id][1:6] == (*counts, sha256(",".join(expected_spans).encode()))
        assert [
            span
            for span in rows[doc_id].spans.split(",")
            if span and "_like" not in span
        ] == expected_spans


def test_language_prediction_accuracy_on_held_out_docs(spark, sample_data):
    docs = read_documents(sample_data)
    rows = queries.language_predictions(spark, sample_data).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in docs if is_held_out(doc_id, 4)
    }
    assert np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in rows]) > 0.97
