"""A small synthetic dataset with ties, duplicates, nulls and malformed values. All of it is made up for the tests."""

import json
import random

from quarterbook.domain import (
    BALANCE_METRICS,
    MACRO_SERIES,
    MACROS,
    MARGINS,
    METRIC_CONCEPTS,
    METRICS,
    STRATEGIES,
)
from tests.builders import (
    REGISTRIES,
    company,
    make_fact,
    instant,
    make_observation,
    quarter,
    quarter_date_range,
    write_inputs,
)

# The last two sort differently by code point and by UTF-16 code unit.
COMPANY_IDS = ["A", "a", "A ", "", "B,C", "É", "Z", "Ａ", "\U0001f600"]
MALFORMED_DATES = [
    None,
    "",
    "n/a",
    "2019",
    "2021-07",
    "2022-02-30",
    " 2016-03-31",
    "2016-3-31 ",
    "2016-03-3T",
    "0000-00-00",
]
MALFORMED_NUMBERS = [
    None,
    ".",
    " .",
    "",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1,204.5",
    "\t4",
    " 2.5 ",
    "+.5",
    "5.",
    "-1e1",
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "[{}]",
    "null",
    "7",
    "<html>",
    "{} {}",
    "{'a': 1}",
    '{"facts": {',
    "{}",
    '{"facts": null}',
]
SQL_FRAGMENTS = [
    "select",
    "WITH",
    "SELECT 1",
    " ",
    "\n",
    "\r\n",
    "\xa0",
    " ",
    ";",
    "--",
    "/*",
    "*/",
    "'",
    '"',
    "```",
    "```sql\n",
    "SQL",
    "drop",
    "Set",
    "_",
    "1",
    "é",
]


def write_edge_case_inputs(output_dir, seed=7):
    draw = random.Random(seed)
    strategies = [*STRATEGIES * 3, None, "Cost Leadership", "differentiation"]
    ciks = [f"{i // 2:010d}" for i in range(len(COMPANY_IDS) + 2)]
    company_ids = [*COMPANY_IDS, "unregistered"]
    series_ids = [*MACRO_SERIES.values(), "unrate", "LOCAL"]
    facts = [_random_fact(draw, draw.choice(company_ids)) for _ in range(6000)]
    delivered_facts = [
        _random_fact(draw, draw.choice(company_ids)) for _ in range(300)
    ] + facts[:100]
    requests = [
        {
            "query_id": query_id,
            "asked_at": instant(draw.randint(1, 2), draw.randint(0, 23)),
            "sql_text": (
                "".join(draw.choices(SQL_FRAGMENTS, k=draw.randint(0, 8)))
                if query_id
                else None
            ),
        }
        for query_id in range(3000)
    ]
    duplicate_concept_entry = {
        "metric": "turnover",
        "concepts": ["Assets", "Revenues", "Assets"],
    }
    return write_inputs(
        output_dir,
        companies=[
            *map(company, COMPANY_IDS, strategies, ciks),
            company("silent", cik="0000000099"),
        ],
        concept_registry=[*REGISTRIES["concept_registry"], duplicate_concept_entry],
        raw_facts=facts + facts[:200],
        fact_deliveries=[
            {
                "delivery_id": draw.randint(1, 5),
                "landed_at": instant(draw.randint(1, 3), draw.choice([0, 23])),
                **row,
            }
            for row in delivered_facts * 2
        ],
        raw_series=[
            make_observation(draw.choice(series_ids), *_random_observation(draw))
            for _ in range(900)
        ],
        facts_documents=_documents(draw, "cik", ciks, _random_facts_body),
        series_documents=_documents(draw, "series_id", series_ids, _random_series_body),
        comparisons=[
            {
                "comparison_id": comparison_id,
                "company_a": draw.choice(company_ids),
                "company_b": draw.choice([*company_ids, "silent"]),
                "margin_name": draw.choice(MARGINS),
                "macro_name": draw.choice(MACROS),
                "year_from": draw.choice([None, -(2**31), 2016, 2019, 2040]),
                "year_to": draw.choice([None, 2000, 2016, 2019, 2**31 - 1]),
            }
            for comparison_id in range(150)
        ],
        sql_requests=requests + requests[:50],
    )


def _maybe_corrupt(draw, valid_value, corrupt_values):
    return draw.choice(corrupt_values) if draw.random() < 0.08 else valid_value


def _random_fact(draw, company_id):
    metric = draw.choice(METRICS)
    start, end = quarter_date_range(
        draw.randrange(20), draw.choice([1, 1, 1, 1, 2, 3, 4])
    )
    amount = draw.choice([256.0, 512.0] if metric == "revenue" else [32.0, 96.0, 256.0])
    return make_fact(
        company_id,
        metric,
        _maybe_corrupt(
            draw,
            None if metric in BALANCE_METRICS else start,
            [*MALFORMED_DATES, start, end, start[:-1] + "5"],
        ),
        _maybe_corrupt(draw, end, [*MALFORMED_DATES, end[:-2] + "27"]),
        _maybe_corrupt(draw, amount, [None, 0.0, -64.0, 1e6]),
        _maybe_corrupt(
            draw,
            quarter(draw.choice([12, 13, 24, 25, 26])).isoformat(),
            MALFORMED_DATES,
        ),
        draw.randrange(len(METRIC_CONCEPTS[metric])),
        form=draw.choice([None, "10-K", "10-Q"]),
    )


def _random_observation(draw):
    obs_date = draw.choice(quarter_date_range(draw.randrange(-10, 22)))
    return _maybe_corrupt(draw, obs_date, MALFORMED_DATES), _maybe_corrupt(
        draw, str(draw.randint(0, 999) / 8), MALFORMED_NUMBERS
    )


def _documents(draw, key_column, key_values, make_body):
    bodies = MALFORMED_BODIES + [
        json.dumps(make_body(draw), indent=draw.choice([None, 1])) for _ in range(24)
    ]
    return [
        {
            "document_id": document_id,
            key_column: draw.choice(key_values),
            "fetched_at": instant(draw.randint(1, 3), 23),
            "body": body,
        }
        for document_id, body in enumerate(bodies)
    ]


def _random_facts_body(draw):
    def make_entries():
        facts = [
            _random_fact(random.Random(draw.randrange(12)), "")
            for _ in range(draw.randint(0, 8))
        ]
        return [
            {
                "start": row["start_date"],
                "end": row["end_date"],
                "val": row["val"],
                "fy": 2020,
            }
            for row in facts
        ]

    def make_concepts():
        names = draw.sample(
            ["Revenues", "revenues", "Assets", "GrossProfit", "Turnover"],
            draw.randint(0, 4),
        )
        nodes = {
            name: {"units": {"USD": make_entries(), "usd": make_entries(), "EUR": None}}
            for name in names
        }
        return {
            name: _maybe_corrupt(draw, node, [None, {}]) for name, node in nodes.items()
        }

    return {
        "cik": 1,
        "facts": {"us-gaap": make_concepts(), "US-GAAP": make_concepts(), "dei": None},
    }


def _random_series_body(draw):
    observations = [
        _random_observation(random.Random(draw.randrange(60)))
        for _ in range(draw.randint(0, 40))
    ]
    return {
        "observations": _maybe_corrupt(
            draw,
            [{"date": obs_date, "value": value} for obs_date, value in observations]
            + [{}],
            [None],
        )
    }
