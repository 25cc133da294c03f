"""Quality rules kept as a ledger: every rule is evaluated once, policies are chosen later."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import Texts, is_space, mix
from shelfwise.llm.words import map_texts

#: Rules in bit order: a document fails where the condition holds. Bits are never reused for another rule.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_or_long_words": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "shouting": "10 * n_exclamations > 3 * n_words",
}
#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations",
)


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts for every row of a slice.

    word_chars: code points in words. n_symbols: characters of ``#*$%&|<>``. n_lines: lines with a word; n_dup_lines:
    those equal to an earlier one. n_repeat_words: words in three-word windows found twice or more. n_capitals: ASCII capitals.
    """
    n, data = len(texts.starts), texts.data
    inked = ~is_space(data)

    def per_row(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return sums[texts.ends] - sums[texts.starts]

    def keys(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return mix(hashes + mix(row.astype(np.uint64)))

    begin, end = texts.words()
    row = texts.row_of(begin)
    word = texts.hashes(begin, end)
    repeated = np.zeros(len(word), bool)
    if len(word) > 2:
        whole = row[2:] == row[:-2]
        windows = keys(row[:-2], word[:-2] + np.uint64(3) * mix(word[1:-1]) + np.uint64(7) * mix(mix(word[2:])))[whole]
        _, back, counts = np.unique(windows, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(whole)[counts[back] > 1]
        for k in range(3):
            repeated[twice + k] = True
    line, line_end = texts.lines()
    ink = np.concatenate([[0], np.cumsum(inked)])
    worded = ink[line_end] > ink[line]
    line, line_end = line[worded], line_end[worded]
    line_row = texts.row_of(line)
    _, first = np.unique(keys(line_row, texts.hashes(line, line_end)), return_index=True)
    lines = np.bincount(line_row, minlength=n)
    return {
        "n_words": np.bincount(row, minlength=n),
        "word_chars": per_row(inked & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))),
        "n_dup_lines": lines - np.bincount(line_row[first], minlength=n),
        "n_repeat_words": np.bincount(row[repeated], minlength=n),
        "n_lines": lines,
        "n_capitals": per_row((data >= 65) & (data <= 90)),
        "n_exclamations": per_row(data == 33),
    }


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measures and failure bits of every document of ``docs`` (doc_id, text, ...); other columns are kept.
    A column of ``docs`` named like a measure gives way to it.

    Null and empty texts have no words, so they fail ``few_words`` alone. Repeated rows are measured alike.
    """
    measured = map_texts(docs.drop(*MEASURES, "failures"), ", ".join(f"{m} long" for m in MEASURES), measure)
    bits = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failures", bits.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row keeps its document under a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that it rejects, and those kept if only this rule were dropped.

    Documents are first counted by their failure bits, so the texts are not read again for another policy.
    """
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]))
    rows = counts.select("bits", "count", F.inline(rules))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return rows.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
    )


def document_quality(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """Measures, base rules and a policy's verdict for every document of ``docs`` (doc_id, text)."""
    ledger = quality_ledger(docs.select("doc_id", "text"))
    base = ~passes("base")
    return ledger.select("doc_id", *MEASURES[:5], base.alias("base_failed"), (~base & passes(policy)).alias("kept"), "failures")
