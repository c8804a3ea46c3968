"""Encode a corpus to token IDs and decode it back, matching the output of the ``tokenizers`` library.

IDs are stored as one binary value of little-endian uint32 per document, the layout that training jobs
memory-map. Each task splits its texts into fragments with vectorized operations and encodes only the distinct
fragments that are not already cached. There is no shuffle, and only the tokenizer file is broadcast.
"""

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from quarterbook.llm.arrays import to_binary_array, from_binary_array, to_list_array
from quarterbook.llm.bpe import BytePairModel, build_byte_alphabet
from quarterbook.llm.fragment_cache import FragmentCache
from quarterbook.llm.texts import Columns, Texts, with_struct_fields, with_text_fields
from quarterbook.llm.workers import prepare_workers

ID_TYPE = np.dtype("<u4")
CACHED_FRAGMENTS = 1_500_000

# The two supported preprocessing pipelines, as they appear in tokenizer files. In both, a token never extends from
# a letter or digit into an ASCII character of another class, or from a visible character into whitespace.
_BYTE_LEVEL_PREPROCESSING = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_LOWERCASE_PREPROCESSING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ASCII_DIGIT = np.array([bytes([byte]).isdigit() for byte in range(256)])
_ASCII_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def encode(docs: DataFrame, tokenizer_path: str, and_decode: bool = False) -> DataFrame:
    """Tokenize each full ``text``, adding the token ``ids`` and their count, ``n_tokens``.

    No special tokens are inserted and there is no truncation or padding. A special token that appears literally
    in a text is encoded as its ID. Null or empty text produces no IDs, and duplicate rows are preserved.
    If ``and_decode`` is set, ``decoded`` is added in the same pass.
    """
    get_tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: Texts) -> Columns:
        ids, offsets = get_tokenizer().encode(texts)
        decoded = get_tokenizer().decode(ids, offsets) if and_decode else None
        return {
            "ids": to_binary_array(ids, offsets),
            "n_tokens": np.diff(offsets),
            "decoded": decoded,
        }

    schema_ddl = "ids binary, n_tokens long" + (
        ", decoded string" if and_decode else ""
    )
    return with_text_fields(docs, encode_batch, schema_ddl)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column.

    Special tokens are kept, unknown IDs are dropped, and null decodes to an empty string.
    """
    prepare_workers(df.sparkSession)
    get_tokenizer = _broadcast_tokenizer(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_tokenizer().decode(*from_binary_array(ids, ID_TYPE))

    return with_struct_fields(
        df, F.struct(decode_udf(coalesce("ids", lit(b""))).alias("decoded"))
    )


class Tokenizer:
    """A batched byte-level BPE tokenizer, built from the contents of a tokenizer JSON file."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        self._lowers_words = _validate_tokenizer_spec(spec) is _LOWERCASE_PREPROCESSING
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._model = BytePairModel(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._bytes_of = {
            ord(symbol): byte for byte, symbol in enumerate(build_byte_alphabet())
        }
        self._cache = FragmentCache(CACHED_FRAGMENTS)

        # Unicode tables differ between libraries, so ``tokenizers`` normalizes and pre-tokenizes unusual fragments.
        preprocessor_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = tokenizers.Tokenizer.from_str(json.dumps(preprocessor_spec))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._may_open_fragment = ~_ASCII_LETTER & (np.arange(256) < 128)
        self._may_open_fragment[list("".join(longest_first).encode())] = False

        self._restores_bytes = spec["decoder"] is not None
        tokens = {token_id: token for token, token_id in model["vocab"].items()}
        pieces = {
            i: self._as_bytes(token) if self._restores_bytes else token.encode()
            for i, token in tokens.items()
        }
        pieces |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._pieces = pa.array(
            [pieces.get(token_id) for token_id in range(max(pieces) + 2)], pa.binary()
        )
        self._is_known = self._pieces.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        split_points = self._fragment_bounds(texts)
        fragments = to_binary_array(texts.data, split_points).dictionary_encode()
        cached = self._cache.get(fragments.dictionary)
        misses = fragments.dictionary.filter(cached.is_null())
        encoded = pa.array(
            map(self._encode_fragment, misses.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        self._cache.put(misses, encoded)
        ids, offsets = from_binary_array(
            pc.replace_with_mask(cached, cached.is_null(), encoded).take(
                fragments.indices
            ),
            ID_TYPE,
        )
        return ids, offsets[np.searchsorted(split_points, texts.bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each sequence of IDs to text. If the tokenizer has no decoder, join the raw tokens with spaces."""
        ids = np.minimum(ids, len(self._pieces) - 1)
        known_indices = np.flatnonzero(self._is_known[ids])
        pieces = to_list_array(
            self._pieces.take(ids[known_indices]),
            np.searchsorted(known_indices, bounds),
        )
        joined = pc.binary_join(pieces, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _fragment_bounds(self, texts: Texts) -> np.ndarray:
        """Return byte offsets that no token spans.

        These fall at the end of a run of Latin letters or of digits, or at the start of ASCII whitespace.
        """
        data = texts.data
        candidates = np.flatnonzero(self._may_open_fragment[data[2:]]) + 2
        current = data[candidates]
        prev = data[candidates - 1]
        prev2 = data[candidates - 2]
        after_letter = _ASCII_LETTER[prev] | (
            (prev2 == 0xC3) & (prev != 0x97) & (prev != 0xB7)
        )
        # The second-to-last byte of every non-ASCII whitespace character is one of these four values.
        after_visible = np.where(
            prev < 128,
            prev > 32,
            ~np.isin(prev2, (0x80, 0x81, 0x9A, 0xC2), kind="sort"),
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        ends_number = _ASCII_DIGIT[prev] & ~_ASCII_DIGIT[current]
        is_boundary[candidates] = (
            after_letter | ends_number | (after_visible & _ASCII_SPACE[current])
        )
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _encode_fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if _PLAIN_WORD.fullmatch(text) and not self._special.search(text):
            ids = self._model.encode(
                text.lstrip().lower().encode() if self._lowers_words else fragment
            )
        else:
            ids = [
                token_id
                for part in self._special.split(text)
                for token_id in self._encode_part(part)
            ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_part(self, part: str) -> list[int]:
        if part in self._special_ids:
            return [self._special_ids[part]]
        words = self._splitter.pre_tokenize_str(
            self._normalizer.normalize_str(part) if self._lowers_words else part
        )
        return [
            token_id
            for word, _ in words
            for token_id in self._model.encode(self._as_bytes(word))
        ]

    def _as_bytes(self, symbols: str) -> bytes:
        return symbols.translate(self._bytes_of).encode("latin-1")


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast the tokenizer file and return a getter for use in tasks. Executors need no access to the file."""
    description = Path(path).read_text(encoding="utf-8")
    _validate_tokenizer_spec(json.loads(description))
    description_bc = spark.sparkContext.broadcast(description)
    return lambda: _get_worker_tokenizer(description_bc.value)


@lru_cache(maxsize=1)
def _get_worker_tokenizer(description: str) -> Tokenizer:
    return Tokenizer(description)


def _validate_tokenizer_spec(spec: dict) -> list[dict]:
    """Return the spec's preprocessing pipeline. Raise ``ValueError`` if encoding would not match ``tokenizers``."""
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    options += [
        token["normalized"] for token in spec["added_tokens"] if spec["normalizer"]
    ]
    stages = [stage for stage in (spec["normalizer"], spec["pre_tokenizer"]) if stage]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    pipeline = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]
    for supported in (_BYTE_LEVEL_PREPROCESSING, _LOWERCASE_PREPROCESSING):
        if (
            pipeline == supported
            and model["type"] == "BPE"
            and decoder["type"] == "ByteLevel"
            and not any(options)
        ):
            return supported
    raise ValueError(
        "Only plain byte-level BPE is supported, either keeping spaces or on lower-cased words."
    )
