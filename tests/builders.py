"""Builders for small test inputs. All companies, filings and texts are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.domain import MACRO_SERIES, METRIC_CONCEPTS
from quarterbook.sources import schemas
from quarterbook.sources.tables import create_literal_table

REGISTRIES = {
    "concept_registry": [
        {"metric": metric, "concepts": list(concepts)}
        for metric, concepts in METRIC_CONCEPTS.items()
    ],
    "series_registry": [
        {"series_id": series_id, "series_label": label}
        for label, series_id in MACRO_SERIES.items()
    ],
}


def company(company_id, strategy="cost leadership", cik="0000000001"):
    name = f"{company_id} Inc."
    return {
        "company_id": company_id,
        "company_name": name,
        "cik": cik,
        "ticker": company_id,
        "strategy": strategy,
    }


def make_fact(
    company_id, metric, start, end, val, filed="2024-01-01", priority=0, **other
):
    return {
        "company_id": company_id,
        "company_name": "name at loading",
        "cik": "0000000001",
        "metric": metric,
        "concept": METRIC_CONCEPTS[metric][priority],
        "concept_priority": priority,
        "unit": "USD",
        "start_date": start,
        "end_date": end,
        "val": val,
        "filed": filed,
        **other,
    }


def make_observation(series_id, obs_date, obs_value):
    return {
        "series_id": series_id,
        "series_label": series_id.lower(),
        "obs_date": obs_date,
        "obs_value": obs_value,
    }


def instant(day, hour=6):
    """Return a UTC timestamp on the given day of January 2025."""
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def quarter(quarter_index):
    """Return the first day of a quarter, where index 0 is Q1 2015."""
    return date(2015 + quarter_index // 4, quarter_index % 4 * 3 + 1, 1)


def quarter_date_range(quarter_index, num_quarters=1):
    """Return the ISO start and end dates of ``num_quarters`` consecutive quarters starting at ``quarter_index``."""
    return (
        quarter(quarter_index).isoformat(),
        (quarter(quarter_index + num_quarters) - timedelta(days=1)).isoformat(),
    )


def facts_document(document_id, cik, fetched_at, revenues):
    """Build a facts document that reports revenues for consecutive quarters starting in Q1 2015."""
    entries = [
        dict(
            zip(("start", "end"), quarter_date_range(quarter_index), strict=True),
            val=value,
            filed="2024-01-01",
        )
        for quarter_index, value in enumerate(revenues)
    ]
    body = json.dumps({"facts": {"us-gaap": {"Revenues": {"units": {"USD": entries}}}}})
    return {
        "document_id": document_id,
        "cik": cik,
        "fetched_at": fetched_at,
        "body": body,
    }


def make_series_document(document_id, series_id, fetched_at, values_by_date):
    body = json.dumps(
        {
            "observations": [
                {"date": obs_date, "value": value}
                for obs_date, value in values_by_date.items()
            ]
        }
    )
    return {
        "document_id": document_id,
        "series_id": series_id,
        "fetched_at": fetched_at,
        "body": body,
    }


def frame(spark, ddl, records):
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    schema = StructType.fromDDL(ddl)
    return create_literal_table(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def make_mart_df(spark, records):
    """Create a profitability fact table from dictionaries whose ``number`` key holds the quarter index."""
    dated_records = [
        {
            **row,
            "quarter_start": quarter(row["number"]),
            "year": quarter(row["number"]).year,
        }
        for row in records
    ]
    return frame(spark, schemas.PROFITABILITY, dated_records)


def write_rows(path, table_name, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(schemas.TABLES[table_name]))
        ),
        path,
    )


def write_inputs(output_dir, **tables):
    """Write all input tables and return their directory. Omitted registries use defaults; other omitted tables are empty."""
    for name in schemas.TABLES:
        write_rows(
            output_dir / f"{name}.parquet", name, {**REGISTRIES, **tables}.get(name, [])
        )
    return str(output_dir)
