"""End-to-end pipeline tests with injected cases. The insult, the email address and all texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import lit, when

import corpus_pipeline
from quarterbook.llm import queries, stages
from quarterbook.llm.__main__ import main
from quarterbook.llm.corpus import TABLES, held_out, read_corpus
from quarterbook.llm.tokenization import resolve_tokenizer_path
from quarterbook.sources.scratch import spill
from quarterbook.sources.tables import create_literal_table
from tests.llm.samples import documents, generate_text, generate_texts, write_corpus

CLEAN_TEXTS = dict(enumerate(generate_texts(120, seed=1)))
TOXIC_TEXTS = {
    200 + index: f"{text} grubwit"
    for index, text in enumerate(generate_texts(40, seed=2))
}
LONG_TEXT = generate_text(random.Random(3), 5000)
INJECTED_TEXTS = {
    300: LONG_TEXT,
    301: f"{LONG_TEXT} and one more thought",
    302: CLEAN_TEXTS[0],
    303: CLEAN_TEXTS[1].replace(" ", " ### "),
    304: None,
    305: "",
    306: f"{generate_texts(1, seed=4)[0]} kim@mail.example",
    None: generate_texts(1, seed=5)[0],
}
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "kept",
    "n_words",
    "row_key",
    "document",
    "spans",
    "ids",
    "length",
    "a.b",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    docs_df = documents(
        spark,
        [*(CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS).items(), (2, CLEAN_TEXTS[2])],
    )
    labels_df = create_literal_table(
        spark,
        [
            (doc_id, None, int(doc_id in TOXIC_TEXTS))
            for doc_id in CLEAN_TEXTS | TOXIC_TEXTS
        ],
        TABLES["labels"],
    )
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), documents=docs_df, labels=labels_df
    )


def test_each_stage_affects_only_expected_rows_and_preserves_schema(spark, corpus):
    docs_df = read_corpus(spark, corpus, "documents").withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, spill(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_df.dtypes
        affected_ids[name] = {
            row.doc_id
            for row in Counter(input_df.collect()) - Counter(docs_df.collect())
        }
    assert affected_ids == {
        "toxicity": set(TOXIC_TEXTS),
        "quality_rules": {303, 304, 305},
        "near_duplicates": {301, 302, 2},
        "personal_data": {306},
    }
    redacted_row = docs_df.filter("doc_id = 306").first()
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        [*CLEAN_TEXTS, 300, 306, None]
    )
    assert Counter(corpus_pipeline.run(spark, corpus).collect()) == Counter(pieces)


def test_cli_writes_redacted_token_sequences(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", corpus, str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    actual, expected = Counter(), Counter()
    for row in spark.read.parquet(str(tmp_path / "sequences")).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual.update(zip(row.doc_ids, map(tuple, pieces), strict=True))

    hf_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(stages.TRAINING_TOKENIZER)
    )
    expected_texts = CLEAN_TEXTS | {
        300: LONG_TEXT,
        306: INJECTED_TEXTS[306].replace("kim@mail.example", "[EMAIL]"),
        None: INJECTED_TEXTS[None],
    }
    for doc_id, text in expected_texts.items():
        ids = (*hf_tokenizer.encode(text, add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, ids[max(end - 2048, 0) : end]) for end in range(len(ids), 0, -2048)
        )
    assert actual == expected


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, corpus, tmp_path
):
    docs_df = read_corpus(spark, corpus, "documents").withColumn(
        "lang", when(held_out(4), "secret").otherwise("known")
    )
    labels_df = docs_df.select(
        "doc_id", lit(1).alias("quality"), held_out(4).cast("int").alias("toxic")
    )
    corpus_dir = write_corpus(spark, tmp_path, documents=docs_df, labels=labels_df)
    assert {
        row.predicted for row in queries.toxicity_scores(spark, corpus_dir).collect()
    } == {0}
    assert {
        row.lang_pred
        for row in queries.language_predictions(spark, corpus_dir).collect()
    } == {"known", "und"}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path)
    for query in [corpus_pipeline.run, *queries.QUERIES]:
        assert query(spark, corpus_dir).collect() == []


def test_cli_runs_query(spark, corpus, tmp_path):
    main(["quality_ablation", "--data", corpus, "--output", str(tmp_path / "ablation")])
    assert (
        spark.read.parquet(str(tmp_path / "ablation"))
        .filter("rule = 'many_symbols'")
        .first()
        .failing
        == 1
    )
