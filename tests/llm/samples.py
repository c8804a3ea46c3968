"""Small test corpora. All texts, including any names, addresses and numbers, are synthetic."""

import random
import re

from quarterbook.llm.corpus import TABLES
from quarterbook.sources.tables import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "One TWO three",
    "one two THREE",
    "nul\x00inside and no-break space\x1c",
    "İstanbul ΣΑΣ straße é 日本語のテキスト 🙂🙂",
    "12 345 !!!",
    "line\nline\n\n\nline\r\n  \nline",
    "a" * 30_000,
    "la " * 5_000,
]


def split_words(text):
    """Split text on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def generate_text(
    rng, num_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po")
):
    """Generate a text of ``num_words`` words built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_texts(count, seed=0):
    """Generate independent random texts of 25 to 80 words each."""
    rng = random.Random(seed)
    return [generate_text(rng, rng.randint(25, 80)) for _ in range(count)]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from texts (using their index as the ID) or ``(doc_id, text[, lang])`` tuples."""
    padded_rows = [
        (*row, None)[:3] if isinstance(row, tuple) else (i, row, None)
        for i, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text, lang in padded_rows
    ]
    return create_literal_table(spark, records, TABLES["documents"]).repartition(
        partitions
    )


def write_corpus(spark, output_dir, **tables):
    """Write all corpus tables and return their directory. Omitted tables are empty."""
    for name, schema in TABLES.items():
        tables.get(name, create_literal_table(spark, [], schema)).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def index_by_id(df, key="doc_id"):
    """Collect rows into a dictionary indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
