"""Document quality rules, with results recorded in a bitmask ledger.

Scanning the text is the expensive part of filtering, so it is done once: ``build_ledger`` computes metrics for every
document and sets one bit per failed rule. The ledger can be stored without the text. Bitwise operations are then
enough to evaluate any policy (``apply_policy``) and to measure the impact of each rule (``ablate_rules``).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftleft, when

from quarterbook.functions.columns import explode_rows
from quarterbook.llm.arrays import (
    chain_hash,
    mix64,
    find_run_offsets,
    segment_sums,
    count_pairs,
)
from quarterbook.llm.texts import Columns, Texts, TokenizedTexts, with_text_fields

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text holds more than once",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter of any script",
    "n_upper_words": "words whose cased letters are all capitals",
    "top_word_count": "occurrences of the most frequent word",
    "n_echo_words": "words that equal the word before them",
}


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the measurements. Its ``bit`` (0 to 62) is persisted in ledgers and must not be reused."""

    bit: int
    name: str
    fails_when: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it fails none of them."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The combined bitmask of the policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def passes(self) -> Column:
        """Return a boolean column that is true for ledger rows that fail none of the policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


TOO_SHORT = Rule(0, "too_short", "n_words < 20")
REPEATED_PASSAGES = Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words")
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"),
    Rule(5, "few_letters", "100 * n_letter_words < 60 * n_words"),
    Rule(6, "shouting", "100 * n_upper_words > 60 * n_words"),
    Rule(7, "one_word_dominates", "100 * top_word_count > 40 * n_words"),
    Rule(8, "stuttering", "100 * n_echo_words > 30 * n_words"),
)
BASE_POLICY = Policy(1, (TOO_SHORT, REPEATED_PASSAGES))
CURRENT_POLICY = Policy(2, RULES)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the ``MEASUREMENTS`` of each full ``text``, plus the ``failure_bits`` and ``checked_bits`` bitmasks.

    Rows are processed independently, including duplicates, so there is no shuffle. A null or empty text gets zero
    for every measurement and therefore fails only ``too_short``.
    """
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62.")
    metrics_df = with_text_fields(
        docs, _compute_measurements, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    bits = [
        shiftleft(expr(rule.fails_when).eqNullSafe(True).cast("long"), rule.bit)
        for rule in rules
    ]
    return metrics_df.withColumns(
        {
            "failure_bits": reduce(
                lambda acc, bit: acc.bitwiseOR(bit), bits, lit(0).cast("long")
            ),
            "checked_bits": lit(sum(1 << rule.bit for rule in rules)).cast("long"),
        }
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``policy_version`` and ``kept``, which is null if the result depends on a rule the ledger did not check."""
    all_checked = col("checked_bits").bitwiseAND(policy.mask) == policy.mask
    is_kept = policy.passes() & when(all_checked, True)
    return ledger.withColumns({"policy_version": lit(policy.version), "kept": is_kept})


def ablate_rules(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """Measure the effect of removing each rule from each policy. An empty ledger produces no rows.

    Returns one row per ``policy_version`` and ``rule``, with counts of the documents that fail the rule (``failing``),
    pass the whole policy (``kept``) and fail only this rule (``regained``, totalling ``regained_words`` words).
    ``implied_bits`` marks the other rules that every failing document also fails. The ledger is pre-aggregated by
    distinct bitmask.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        {
            "policy_version": lit(policy.version),
            "rule": lit(rule.name),
            "rule_bit": lit(1 << rule.bit).cast("long"),
            "failed": col("failure_bits").bitwiseAND(policy.mask),
        }
        for policy in policies
        for rule in policy.rules
    ]
    return (
        bitmask_counts.select("documents", "words", explode_rows(*ablations))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(IF(failed & rule_bit != 0, documents, 0)) AS failing"),
            expr("sum(IF(failed = 0, documents, 0)) AS kept"),
            expr("sum(IF(failed = rule_bit, documents, 0)) AS regained"),
            expr("sum(IF(failed = rule_bit, words, 0)) AS regained_words"),
            expr(
                "bit_and(failed ^ rule_bit) FILTER (WHERE failed & rule_bit != 0) AS implied_bits"
            ),
        )
    )


def _compute_measurements(texts: Texts) -> Columns:
    words = texts.words()
    vocab_strings = words.vocabulary.view(pa.large_string())

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.bounds
        )

    text_ids, _, word_counts = count_pairs(words.owners, words.codes)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, text_ids, word_counts)
    n_lines, n_distinct_lines = _count_lines(texts)
    n_runs = np.diff(
        np.searchsorted(find_run_offsets(words.owners, words.codes), words.bounds)
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocab_strings)),
        "n_symbols": segment_sums(
            texts.translate(bytes(byte in SYMBOLS for byte in range(256))).data,
            texts.bounds,
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(_flag_repeated_windows(words), words.bounds),
        "n_lines": n_lines,
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocab_strings, r"\pL")),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocab_strings)),
        "top_word_count": top_word_count,
        "n_echo_words": words.counts - n_runs,
    }


def _count_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    lines = pc.split_pattern(texts.arrow(), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_line_text_ids, _, _ = count_pairs(
        text_ids,
        lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy(),
    )
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )


def _flag_repeated_windows(words: TokenizedTexts) -> np.ndarray:
    """Flag each word in a window that occurs more than once in its text. Windows are compared by 64-bit hash."""
    n_words = len(words.codes)
    n_windows = max(n_words - REPEAT_WINDOW + 1, 0)
    codes = words.codes.astype(np.uint64)
    window_hashes = mix64(words.owners[:n_windows] + 1)
    for shift in range(REPEAT_WINDOW):
        window_hashes = chain_hash(window_hashes, codes[shift : shift + n_windows])
    starts = np.flatnonzero(
        words.owners[:n_windows] == words.owners[n_words - n_windows :]
    )
    window_ids = pa.array(window_hashes[starts]).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(n_words, bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return is_repeated
