"""Tests that each type of data quality check detects violations and that quality gates report the failures."""

import pytest

from quarterbook.operators import quality
from quarterbook.plans import audits, models
from quarterbook.sources.tables import create_literal_table
from tests.compare import assert_same_rows


def test_checks_count_violations(spark):
    df = create_literal_table(
        spark,
        [("a", -1.0), ("a", 1.0), (None, None), ("B", 1.01)],
        "key STRING, margin DOUBLE",
    )
    checks = [
        quality.not_null("key"),
        quality.unique("key"),
        quality.accepted_values("key", ["a", "b"]),
        quality.accepted_range("margin", -1, 1),
        quality.accepted_values("margin", [-1.0, 1.0, 1.01]),
    ]
    report_df = quality.run_checks("t", df, checks).union(
        quality.check_relationship(
            "t", df, "key", create_literal_table(spark, [("B",), (None,)], "key STRING")
        )
    )
    assert_same_rows(
        report_df,
        [
            ("t.key not_null", 1, "FAIL"),
            ("t.key unique", 2, "FAIL"),
            ("t.key accepted_values", 1, "FAIL"),
            ("t.key relationships", 3, "FAIL"),
            ("t.margin accepted_range", 1, "FAIL"),
            ("t.margin accepted_values", 0, "PASS"),
        ],
    )
    with pytest.raises(
        quality.QualityError,
        match=r"t.key unique \(2\), t.margin accepted_range \(1\)$",
    ):
        quality.require_passing(report_df)
    quality.require_passing(report_df.filter("failing = 0"))


def test_require_coverage_rejects_missing_keys_and_empty_source(spark):
    def make_keys_df(keys):
        return create_literal_table(spark, [(key,) for key in keys], "key STRING")

    def check_coverage(source_keys, registered_keys):
        quality.require_coverage(
            quality.coverage(
                "source",
                make_keys_df(source_keys),
                "key",
                make_keys_df(registered_keys),
            ),
            ["source"],
        )

    check_coverage("aab", "a")
    with pytest.raises(quality.QualityError, match="lacks 1 registered key.*such as c"):
        check_coverage("ab", "ac")
    with pytest.raises(quality.QualityError, match="source is empty"):
        check_coverage("", "")


def test_quarantine_splits_fact_table_and_rerun_overwrites_both_outputs(
    spark, warehouse, sample_data
):
    facts_df = warehouse.write_report("facts", models.fact_rows(spark, sample_data))
    for _ in range(2):
        quarantined_df = audits.quarantine(warehouse, facts_df)
    clean_df = warehouse.table(audits.CLEAN_TABLE)
    assert not quarantined_df.isEmpty()
    assert_same_rows(clean_df.union(quarantined_df.drop("violations")), facts_df)
    quality.require_passing(
        quality.run_checks("clean", clean_df, quality.build_fact_row_checks())
    )
