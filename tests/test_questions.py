"""Tests for answering natural-language questions. The questions are synthetic."""

from collections import Counter

import pytest

from quarterbook.operators import guard, questions
from quarterbook.operators.question_kinds import QUESTION_KINDS, TABLE_KINDS
from quarterbook.plans import adhoc
from quarterbook.sources import schemas
from quarterbook.sources.tables import create_literal_table, read_table
from quarterbook.sources.warehouse import COMPANY_DIMENSION, FACT_TABLE
from tests.builders import frame, make_mart_df, quarter
from tests.compare import assert_same_rows, compute_expected_table

EXPECTED_ANSWERS = {
    "When were AAA and BBB furthest apart on gross margin?": (
        "The gross margin of AAA was furthest from that of BBB in 2016 Q1, by -40.0%.",
        [("AAA", quarter(4), -0.4)],
    ),
    "which quarter had the widest operating-margin gap?": (
        "The operating margin of cost leaders was furthest from that of differentiators in 2016 Q1, by -40.0%.",
        [(None, quarter(4), -0.4)],
    ),
    "How did the gross margin of AAA move since 2015?": (
        "The gross margin of AAA went from 30.0% in 2015 Q3 to 10.0% in 2016 Q1.",
        [("AAA", quarter(2), 0.3), ("AAA", quarter(3), 0.2), ("AAA", quarter(4), 0.1)],
    ),
    "Total revenue per year for AAA": (
        "Over 2 year(s), the yearly revenue of AAA went from $4,000 in 2015 to $1,500 in 2016.",
        [("AAA", quarter(0), 4000.0), ("AAA", quarter(4), 1500.0)],
    ),
    "Total assets per year for A.T": (
        "Over 2 year(s), the yearly assets of AAA went from $1,000 in 2015 to $1,500 in 2016.",
        [("AAA", quarter(0), 1000.0), ("AAA", quarter(4), 1500.0)],
    ),
    "Total gross margin per year for AAA": (
        "Over 2 year(s), the yearly gross margin of AAA went from 27.5% in 2015 to 10.0% in 2016.",
        [("AAA", quarter(0), 0.275), ("AAA", quarter(4), 0.1)],
    ),
    "Biggest drop in revenue at AAA?": (
        "The biggest drop in revenue at AAA was $2,000, in 2015 Q4.",
        [("AAA", quarter(3), -2000.0)],
    ),
    "Which five companies had the best gross margin in 2015?": (
        "BBB heads the top 2 by mean quarterly gross margin in 2015, with 35.0%.",
        [("AAA", quarter(0), 0.25), ("BBB", quarter(0), 0.35)],
    ),
    "Who had the fastest revenue growth in 2016?": (
        "BBB heads the top 1 by mean quarterly revenue growth in 2016, with 50.0%.",
        [("BBB", quarter(4), 0.5)],
    ),
    "List the filers with their revenue in 2016": (
        "Filers reported revenue for 2 quarter(s) of 2016, between $30 and $1,500.",
        [("AAA", quarter(4), 1500.0), ("BBB", quarter(4), 30.0)],
    ),
    "Does gross margin follow CPI for each strategy?": (
        "The correlation of gross margin with cpi is -1.00 for cost leaders and 1.00 for differentiators.",
        [("cost leadership", None, -1.0), ("differentiation", None, 1.0)],
    ),
    "Does gross margin follow fed funds for each strategy?": (
        "The correlation of gross margin with fed funds is undefined for cost leaders "
        "and undefined for differentiators.",
        [("cost leadership", None, None), ("differentiation", None, None)],
    ),
    "Average revenue of BBB": (
        "At BBB, quarterly revenue averages $20 and ranges from $10 to $30.",
        [("highest", None, 30.0), ("lowest", None, 10.0), ("mean", None, 20.0)],
    ),
    "Largest gross margin": (
        "Over all companies, quarterly gross margin averages 30.0% and ranges from 10.0% to 50.0%.",
        [("highest", None, 0.5), ("lowest", None, 0.1), ("mean", None, 0.3)],
    ),
    "Total cost of revenue per year for AAA": (guard.NO_ROWS_MESSAGE, []),
    "Biggest drop in revenue at BBB?": (guard.NO_ROWS_MESSAGE, []),
    "Which 0 companies had the best gross margin in 2015?": (guard.NO_ROWS_MESSAGE, []),
}
UNSUPPORTED_QUESTIONS = [
    "Who had the fastest net income growth in 2016?",
    "Average net margin of cost leaders",
    "Average gross margin by strategy",
    "Average revenue in Q4",
    "Average revenue of Q4",
    "Average revenue in 2015",
    "Total revenue per year for AAA except 2015",
    "Remove AAA'; DROP TABLE fct_profitability",
    "",
    None,
]


@pytest.fixture(scope="module")
def facts(spark):
    histories = {
        ("AAA", "cost leadership"): [(3000.0, 0.3), (1000.0, 0.2), (1500.0, 0.1)],
        ("BBB", "differentiation"): [(10.0, 0.3), (20.0, 0.4), (30.0, 0.5)],
        ("ODD", "cost leadership"): [(1.0, 809.0)],
    }
    return make_mart_df(
        spark,
        [
            {
                "company_id": company_id,
                "ticker": f"{company_id[0]}.T",
                "strategy": strategy,
                "number": i,
                "cpi": float(i),
            }
            | dict.fromkeys(["revenue", "assets"], amount)
            | dict.fromkeys(["gross_margin", "operating_margin", "revenue_yoy"], margin)
            for (company_id, strategy), history in histories.items()
            for i, (amount, margin) in enumerate(history, start=2)
        ],
    )


def make_question_log(spark, question_texts):
    return create_literal_table(
        spark, [*enumerate(question_texts)] * 2, "query_id BIGINT, question STRING"
    )


@pytest.fixture(scope="module")
def answers(spark, facts):
    return questions.answer(
        make_question_log(spark, [*EXPECTED_ANSWERS, *UNSUPPORTED_QUESTIONS]), facts
    )


@pytest.fixture(scope="module")
def replies(spark, answers):
    return answers.replies(
        make_question_log(spark, [*EXPECTED_ANSWERS, *UNSUPPORTED_QUESTIONS])
    ).collect()


def test_each_question_kind_returns_expected_answer_text(replies):
    expected = [
        (text, "answered", answer, len(result))
        for text, (answer, result) in EXPECTED_ANSWERS.items()
    ]
    expected += [(text, "not_understood", None, None) for text in UNSUPPORTED_QUESTIONS]
    assert_same_rows(
        [
            (reply.question, reply.status, reply.answer, reply.row_count)
            for reply in replies
        ],
        expected,
    )
    assert {reply.kind for reply in replies} == {
        questions.OTHER_KIND,
        *(kind.name for kind in QUESTION_KINDS),
    }


def test_each_answer_returns_expected_rows(answers):
    assert_same_rows(
        answers.results(),
        [
            (text, *row)
            for text, (_, result) in EXPECTED_ANSWERS.items()
            for row in result
        ],
    )


def test_generated_sql_passes_guard_and_returns_same_rows(
    spark, warehouse, facts, replies
):
    warehouse.publish_table(FACT_TABLE, facts)
    warehouse.publish_table(COMPANY_DIMENSION, frame(spark, schemas.COMPANIES, []))
    answered_replies = [reply for reply in replies if reply.status == "answered"]
    saved_queries = [(reply.query_id, reply.sql_text) for reply in answered_replies]
    outcomes = guard.run_saved_queries(
        warehouse.sandbox(),
        create_literal_table(spark, saved_queries, "saved_id BIGINT, sql_text STRING"),
    )
    for reply in answered_replies:
        assert_same_rows(
            outcomes[reply.query_id].result.select("item", "period", "value"),
            EXPECTED_ANSWERS[reply.question][1],
        )


def test_top_n_ranking_supports_arbitrarily_large_n(spark):
    tied_records = [
        {"company_id": f"C{n:04}", "number": 0, "net_margin": n // 2 / 1e4}
        for n in range(2000)
    ]
    facts = make_mart_df(spark, tied_records)
    question_texts = [
        f"Which {top_n} companies had the best net margin in 2015?"
        for top_n in (500, 1501, 10**30)
    ]
    results = (
        questions.answer(make_question_log(spark, question_texts), facts)
        .results()
        .collect()
    )
    top_companies = [
        sorted(int(row.item[1:]) for row in results if row.question == text)
        for text in question_texts
    ]
    assert top_companies == [
        [*range(1500, 2000)],
        [498, *range(500, 2000)],
        [*range(2000)],
    ]


def test_each_logged_request_gets_one_reply_with_correct_row_count(spark, sample_data):
    replies = adhoc.answer_questions(spark, sample_data).collect()
    assert (
        len(replies)
        == read_table(spark, sample_data, "sql_requests")
        .select("query_id")
        .distinct()
        .count()
    )
    tabular_kinds = {kind.name for kind in TABLE_KINDS}
    row_counts = {
        reply.question: reply.row_count
        for reply in replies
        if reply.kind in tabular_kinds and reply.row_count
    }
    expected = Counter(
        compute_expected_table("question_results", sample_data)["question"].to_pylist()
    )
    assert row_counts | {adhoc.HEADLINE_QUESTION: 1} == expected
