"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements and one
bit per failed rule, so policies (versioned sets of rules) are a bitwise test and the
effect of dropping a rule from a policy is a count over bit patterns.  Texts aren't read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.text import byte_slices, shingle_hashes, word_hashes

SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters",
            "longest_word")

# Each rule's bit is its place in this table: add rules at the end and never reuse a place.
# A condition holds for documents that fail; it reads the measurements only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letters < 70 * word_chars",
    "endless_word": "longest_word > 1000",
}

POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "short_words", "long_words", "many_symbols", "repeated_lines",
           "few_letters", "endless_word"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in POLICIES[policy])


def _repeated_words(words: np.ndarray, at: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text: how many words lie in a window of ``size`` words that the text has twice or more."""
    texts = len(at) - 1
    if len(words) < size:
        return np.zeros(texts, np.int64)
    owner = np.repeat(np.arange(texts), np.diff(at))
    starts = np.flatnonzero(owner[:len(words) - size + 1] == owner[size - 1:])
    windows = shingle_hashes(words, size)[starts] + owner[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[starts[repeated] + k] = True
    return np.bincount(owner[covered], minlength=texts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS.encode())] = True
    for batch in batches:
        for first, data, offsets in byte_slices(batch.column("text")):
            def per_text(mask: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

            words, at = word_hashes(data, offsets, fold_case=False)
            blank = (data == 32) | ((data >= 9) & (data <= 13))
            leads = (data & 0xC0) != 0x80  # one such byte in each code point
            letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC3) & leads
            raw, dup_lines, longest = data.tobytes(), [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                lines = [line for line in raw[a:b].split(b"\n") if line and not line.isspace()]
                dup_lines.append(len(lines) - len(set(lines)))
                longest.append(max(map(len, raw[a:b].split()), default=0))
            columns = [np.diff(at), per_text(leads & ~blank), per_text(is_symbol[data]), per_text(data == 10) + 1,
                       np.array(dup_lines), _repeated_words(words, at), per_text(letter), np.array(longest)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(offsets) - 1), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", *MEASURES])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the measurements (long) and ``failures``, a long with the bit of each failed rule.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    characters other than ASCII white space; ``n_repeat_words`` counts words in
    three-word windows that the text has twice or more, ``n_dup_lines`` lines with a
    word that equal an earlier line.  A null text measures as an empty one.
    """
    measured = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                .mapInArrow(_measure, ", ".join(f"{c} long" for c in ("doc_id", *MEASURES))))
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str):
    """Column: whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``failed`` documents, and ``only`` those that no other of its rules removes.

    Documents are first counted by bit pattern, so no more rows are shuffled than there are patterns.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    failed = F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)
    return (patterns.select("bits", "count", F.inline(rules)).groupBy("rule")
            .agg(F.sum(failed).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only")))
