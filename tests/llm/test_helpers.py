"""Tests for the array and text helpers."""

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from quarterbook.llm.arrays import pack_arrays, unpack_arrays
from quarterbook.llm.texts import iter_text_slices, with_text_fields
from tests.llm.samples import split_words


@settings(deadline=None)
@given(st.lists(st.text("ab \n\t\x00é ", max_size=12), max_size=6), st.integers(1, 30))
def test_slices_preserve_text_and_word_boundaries(texts, slice_bytes):
    actual_words = []
    for row_slice, batch in iter_text_slices(
        pa.array(["skipped", *texts], pa.string())[1:], slice_bytes
    ):
        assert batch.arrow().to_pylist() == texts[row_slice]
        words = batch.words()
        decoded_words = [
            word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
        ]
        actual_words += [
            decoded_words[start:end]
            for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True)
        ]
    assert actual_words == [split_words(text) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=9), min_size=1, max_size=4)
)
def test_pack_arrays_round_trips(lists):
    unpacked = unpack_arrays(
        pack_arrays(*[np.array(values, np.uint64) for values in lists])
    )
    assert [values.view(np.uint64).tolist() for values in unpacked] == lists


def test_with_text_fields_overwrites_conflicting_columns_and_replaces_invalid_utf8(
    spark,
):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_text_col = unhex(lit("61FF62")).cast("string").alias("text")
    input_df = spark.range(1).select(
        invalid_text_col, lit("old").alias("SEEN"), lit(7).alias("a.b`c")
    )
    result_df = with_text_fields(
        input_df, lambda texts: {"seen": texts.arrow()}, "seen string"
    )
    assert result_df.drop("text").first().asDict() == {"a.b`c": 7, "seen": "a�b"}


def test_first_operator_ships_package_to_workers_without_it(pytestconfig, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(pytestconfig.rootpath)!r})
from quarterbook.llm.quality import build_ledger
from quarterbook.session import build_session
spark = build_session("shipping", {{"spark.master": "local[1]"}})
assert build_ledger(spark.sql("SELECT 'two words' AS text")).first().n_words == 2
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
    )
