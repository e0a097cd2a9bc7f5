import re
from collections import Counter

from tests.llm.samples import SPACES, by_id, documents, table
from vitalis.llm.quality_rules import POLICIES, RULES, SYMBOLS, ablation, passes, policy_mask, rule_ledger


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measurements(spark):
    rows = documents(6, 80) + [(1000, "a a a a"), (1001, "A b c a b c\nA b c"), (1002, "x\nx\n\n\nx ")]
    ledger = rule_ledger(table(spark, rows, "n_words failures"))
    got = by_id(ledger, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {k: measured(text) for k, text in rows}
    assert rule_ledger(table(spark, [])).count() == 0


def test_policies_and_ablation_follow_the_bits(spark):
    ledger = rule_ledger(table(spark, documents(7, 120))).cache()
    rows = ledger.select("failures", passes("base").alias("base"), passes("v1").alias("v1")).collect()
    bits = {rule: 1 << k for k, rule in enumerate(RULES)}
    for row in rows:
        assert row.base == (not row.failures & (bits["few_words"] | bits["repeated_phrases"]))
        assert row.base or not row.v1
    mask = policy_mask("v1")
    want = {rule: (sum(bool(r.failures & bits[rule]) for r in rows), sum(r.failures & mask == bits[rule] for r in rows))
            for rule in POLICIES["v1"]}
    got = {r.rule: (r.failed, r.only) for r in ablation(ledger, "v1").collect()}
    assert got == want and want["few_words"][0] > 0
