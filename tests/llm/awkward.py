"""A corpus of edge cases for every query. All texts, addresses and numbers are synthetic test data."""

import math
import random

from quarterbook.llm.corpus import TABLES
from quarterbook.sources.tables import create_literal_table
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, write_corpus

TEXT_FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x85", "\xa0", "\u2028", "\u3000"],
    *[
        "the ",
        "THE ",
        "it's",
        "'LL",
        "e\u0301",
        "ΟΔΟΣ",
        "İ",
        "語",
        "🙂",
        "#",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
    *[
        "a5 ",
        "0",
        "256",
        ".",
        "-",
        "@",
        "kim@mail.example",
        "10.0.0.1",
        "4111111111111111",
        "+1 (202) 555-0100",
    ],
]


def write_edge_case_corpus(spark, output_dir):
    """Write the edge-case corpus and return its directory."""
    rng = random.Random(11)
    return write_corpus(
        spark,
        output_dir,
        documents=documents(spark, _generate_texts(rng)),
        embeddings=create_literal_table(
            spark, _generate_embeddings(rng), TABLES["embeddings"]
        ),
        pages=create_literal_table(spark, _generate_pages(), TABLES["pages"]),
    )


def _generate_texts(rng):
    fuzzed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))) for _ in range(250)
    ]
    sequence_boundary_texts = [
        " the" * num_tokens for num_tokens in (2046, 2047, 2048, 4095, 4096)
    ]
    min_length_boundary_texts = [
        generate_text(rng, num_words) for num_words in (19, 20, 21)
    ]
    repeated_passage_texts = [
        f"{passage} {generate_text(rng, 37)} {passage}"
        for passage in (generate_text(rng, num_words) for num_words in (7, 8, 9))
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *fuzzed_texts[:10],
        *sequence_boundary_texts,
        *min_length_boundary_texts,
        *repeated_passage_texts,
    ]


def _generate_embeddings(rng):
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, math.inf, 0.0],
    ]
    tied_vectors = [rng.choices([-0.5, -0.001, 0.0, 0.25], k=3) for _ in range(60)]
    return [
        (25 * i, vector)
        for i, vector in enumerate(
            [*invalid_vectors, *tied_vectors, *invalid_vectors[::-1]], -8
        )
    ]


def _generate_pages():
    payloads = [
        None,
        "",
        "s" * 999,
        "s" * 1000,
        "é" * 499,
        "é" * 500,
        "0\r\n\r\nWARC/1.1\r\n" * 4000,
    ]
    return [(page_id, None, html) for page_id, html in enumerate(payloads * 3, -5)]
