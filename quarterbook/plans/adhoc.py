"""Ad-hoc SQL: audit generated SQL, run saved queries and answer natural-language questions."""

from pyspark.sql import DataFrame, Row, SparkSession

from quarterbook.operators import guard, questions, sql_log
from quarterbook.operators.question_kinds import TABLE_KINDS
from quarterbook.plans import build
from quarterbook.sources.tables import create_literal_table, read_table, union_by_name
from quarterbook.sources.warehouse import FACT_TABLE, Warehouse

HEADLINE_QUESTION = "Which quarter had the widest operating-margin gap?"


def sql_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip code fences and comments from each logged SQL query."""
    return sql_log.clean_requests(read_table(spark, data_dir, "sql_requests"))


def sql_unfence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged SQL query as it would be executed, with its code fence stripped."""
    return sql_clean_text(spark, data_dir).drop("uncommented")


def sql_strip_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged SQL query as the guard validates it, with its comments stripped."""
    return sql_clean_text(spark, data_dir).drop("unfenced")


def sql_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged SQL request is a single read-only query, with the rejection reason if not."""
    return sql_log.audit_requests(read_table(spark, data_dir, "sql_requests"))


def sql_audit_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged queries that the guard misclassifies because it ignores quoting."""
    return sql_log.find_quoting_misclassifications(
        read_table(spark, data_dir, "sql_requests")
    )


def run_sql(warehouse: Warehouse, sql_text: str | None) -> guard.QueryOutcome:
    """Validate a SQL query and, if the guard accepts it, run it against the warehouse's marts."""
    query_df = create_literal_table(
        warehouse.spark, [(0, sql_text)], "saved_id BIGINT, sql_text STRING"
    )
    return guard.run_saved_queries(warehouse.sandbox(), query_df)[0]


def ask(warehouse: Warehouse, question: str) -> tuple[Row, DataFrame]:
    """Answer a natural-language question from the fact table, returning the reply and the full result set."""
    request_df = create_literal_table(
        warehouse.spark, [(0, question)], "query_id BIGINT, question STRING"
    )
    answers = questions.answer(request_df, warehouse.table(FACT_TABLE))
    return answers.replies(request_df).first(), answers.results().drop("question")


def saved_query_outcomes(
    spark: SparkSession, data_dir: str
) -> dict[int, guard.QueryOutcome]:
    """Publish the marts and run the saved queries against them. Each successful outcome holds its full result."""
    sandbox = build.create_warehouse_with_marts(spark, data_dir).sandbox()
    return guard.run_saved_queries(
        sandbox, read_table(spark, data_dir, "saved_queries")
    )


def guarded_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries that the guard accepts against the marts, and report the outcome of every query."""
    return guard.describe_outcomes(spark, saved_query_outcomes(spark, data_dir))


def query_result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of each successful saved query."""
    return guard.preview_outcomes(spark, saved_query_outcomes(spark, data_dir))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated SQL and a one-sentence answer for each logged question. The logged SQL is never executed."""
    facts_df = build.create_warehouse_with_marts(spark, data_dir).table(FACT_TABLE)
    requests_df = read_table(spark, data_dir, "sql_requests")
    return questions.answer(requests_df, facts_df).replies(requests_df)


def question_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all result rows for the headline question and each distinct logged question that asks for a table."""
    facts_df = build.create_warehouse_with_marts(spark, data_dir).table(FACT_TABLE)
    headline_df = create_literal_table(spark, [(HEADLINE_QUESTION,)], "question STRING")
    return questions.answer(
        union_by_name(read_table(spark, data_dir, "sql_requests"), headline_df),
        facts_df,
        TABLE_KINDS,
    ).results()
