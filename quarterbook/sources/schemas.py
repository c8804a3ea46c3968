"""DDL schemas for the input tables, the fact table and the JSON bodies of fetched documents."""

from quarterbook.domain import MACROS, MARGINS, METRICS

COMPANIES = (
    "company_id STRING, company_name STRING, cik STRING, ticker STRING, strategy STRING"
)
CONCEPT_REGISTRY = "metric STRING, concepts ARRAY<STRING>"
SERIES_REGISTRY = "series_id STRING, series_label STRING"
RAW_FACTS = (
    "company_id STRING, company_name STRING, cik STRING, metric STRING, concept STRING, concept_priority INT, "
    "unit STRING, start_date STRING, end_date STRING, val DOUBLE, fy INT, fp STRING, form STRING, "
    "filed STRING, frame STRING"
)
FACT_DELIVERIES = f"delivery_id BIGINT, landed_at TIMESTAMP, {RAW_FACTS}"
RAW_SERIES = "series_id STRING, series_label STRING, obs_date STRING, obs_value STRING"
FACTS_DOCUMENTS = "document_id BIGINT, cik STRING, fetched_at TIMESTAMP, body STRING"
SERIES_DOCUMENTS = (
    "document_id BIGINT, series_id STRING, fetched_at TIMESTAMP, body STRING"
)
COMPARISONS = (
    "comparison_id BIGINT, company_a STRING, company_b STRING, margin_name STRING, macro_name STRING, "
    "year_from INT, year_to INT"
)
SQL_REQUESTS = "query_id BIGINT, asked_at TIMESTAMP, question STRING, sql_text STRING"
SAVED_QUERIES = "saved_id BIGINT, title STRING, sql_text STRING"

TABLES = {
    "companies": COMPANIES,
    "concept_registry": CONCEPT_REGISTRY,
    "series_registry": SERIES_REGISTRY,
    "raw_facts": RAW_FACTS,
    "fact_deliveries": FACT_DELIVERIES,
    "raw_series": RAW_SERIES,
    "facts_documents": FACTS_DOCUMENTS,
    "series_documents": SERIES_DOCUMENTS,
    "comparisons": COMPARISONS,
    "sql_requests": SQL_REQUESTS,
    "saved_queries": SAVED_QUERIES,
}

PROFITABILITY = (
    "profitability_id STRING, company_id STRING, company_name STRING, ticker STRING, strategy STRING, "
    "quarter_start DATE, year INT, quarter INT, "
) + ", ".join(f"{name} DOUBLE" for name in (*METRICS, *MARGINS, "revenue_yoy", *MACROS))

RAW_FACT_COLUMNS = tuple(field.split()[0] for field in RAW_FACTS.split(","))

# Taxonomies, concepts and units are map keys, so the schema does not depend on which ones a document contains.
_FACT_ENTRY_TYPE = (
    "STRUCT<start: STRING, `end`: STRING, val: DOUBLE, fy: INT, fp: STRING, form: STRING, "
    "filed: STRING, frame: STRING>"
)
FACTS_BODY = f"facts: MAP<STRING, MAP<STRING, STRUCT<units: MAP<STRING, ARRAY<{_FACT_ENTRY_TYPE}>>>>>"
SERIES_BODY = "observations: ARRAY<STRUCT<date: STRING, value: STRING>>"
