"""Byte and word array representations of texts, with conversions to and from Spark columns.

All text operators share these conventions: null text is treated as empty, invalid UTF-8 is replaced with U+FFFD,
words are delimited by ASCII whitespace, and an output column replaces any input column of the same name.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.functions.columns import ColumnOrName, as_column
from quarterbook.llm.arrays import (
    to_binary_array,
    from_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from quarterbook.llm.workers import prepare_workers

SLICE_BYTES = 2**20

Columns = Mapping[str, np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order, as ``codes`` into ``vocabulary``. ``bounds`` holds the text offsets."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_bytes = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes. ``bounds`` holds the text offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list[str]) -> "Texts":
        """Build a batch from non-null strings."""
        return cls(
            *from_binary_array(
                pa.array(texts, pa.string()) if isinstance(texts, list) else texts
            )
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def arrow(self) -> pa.Array:
        """Return the texts as an Arrow string array."""
        return to_binary_array(self.data, self.bounds).view(pa.large_string())

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def translate(self, table: bytes) -> "Texts":
        """Return a copy with every byte mapped through ``table``, as in ``bytes.translate``."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )

    def words(self) -> TokenizedTexts:
        """Split the texts into words on ASCII whitespace."""
        in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = self.bounds[self.bounds < len(self.data)]
        is_word_start[text_starts] = in_word[text_starts]
        word_bytes = self.data[in_word]
        encoded = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        ).dictionary_encode()
        offsets = np.searchsorted(np.flatnonzero(is_word_start), self.bounds)
        return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def iter_text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield slices of about ``slice_bytes`` to bound a task's memory use. Individual texts are never split."""
    data, offsets = from_binary_array(column)
    cumulative_sizes = sizes_to_offsets(np.diff(offsets) + 1)
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + slice_bytes, "right"
                )
            )
            - 1,
        )
        yield slice(start, end), Texts(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def clean_text(text: ColumnOrName = "text") -> Column:
    """Normalize a text column to the non-null, valid UTF-8 that all text operators expect."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def with_text_fields(
    docs: DataFrame,
    func: Callable[[Texts], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``text`` and add its output columns, given by ``schema_ddl``. Only ``text`` leaves the JVM."""
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_fields_udf(column: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(texts), arrow_schema)
            for _, texts in iter_text_slices(column, slice_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return with_struct_fields(docs, compute_fields_udf(clean_text()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns. The ``inline`` generator stops later filters from re-evaluating it."""
    fields = inline(array(struct))
    new_columns = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *[quoted(name) for name in df.columns if name.lower() not in new_columns],
        fields
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns, casting them to ``schema_ddl``."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, using the field order and types of ``schema``."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def quoted(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash, to distinguish documents with duplicate or null IDs."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def join_to_documents(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must be unique on ``row_key``, to ``docs``. Unmatched documents get nulls."""
    new_columns = results_df.drop("row_key").columns
    doc_struct = F.struct(
        *[quoted(name) for name in docs.columns if name.lower() not in new_columns]
    )
    keyed_df = docs.select(row_key().alias("row_key"), doc_struct.alias("document"))
    return keyed_df.join(results_df, "row_key", "left").select(
        "document.*", *new_columns
    )
