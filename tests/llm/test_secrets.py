import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from vitalis.llm import secrets
from vitalis.llm.jobs import secrets_report

# Every credential here is made up for the tests.
LETTERS = string.ascii_letters + string.digits


def made_up_key(rng):
    return "zq_live_" + "".join(rng.choices(LETTERS, k=24))


def made_up_text(rng, words=30):
    parts = ["information", "the", "wonderfulness", "of", "internationalisation", "a", "responsibilities", "characteristically",
             "misunderstandings", "and", "Acknowledgements.", "https://example.org/a-page/with-words", "2024-03-05T10:20:30"]
    return " ".join(rng.choices(parts, k=words))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_unlabelled_credentials_are_found_by_their_format(spark):
    rng = random.Random(5)
    texts = [made_up_text(rng) + (f"\napi_key: {made_up_key(rng)}\n" if k % 4 == 0 else "") for k in range(400)]
    formats = secrets.learn_formats(documents(spark, texts))
    hidden = [made_up_key(rng) for _ in range(40)]
    trial = documents(spark, [f"{made_up_text(rng)} {key}. {made_up_text(rng)}" for key in hidden] + [made_up_text(rng, 200) for _ in range(40)])
    rows = trial.select("doc_id", "text", secrets.find_secrets("text", formats).alias("spans")).orderBy("doc_id").collect()
    found = [[r.text[s.start:s.end] for s in r.spans if s.kind == "format"] for r in rows]
    assert sum(own == [key] for own, key in zip(found, hidden)) >= 38
    assert not any(found[40:])


def test_examples_teach_a_format_that_no_text_labels(spark):
    rng = random.Random(6)
    texts = documents(spark, [made_up_text(rng) for _ in range(100)])
    assert not set(secrets.learn_formats(texts)) - {"other"}
    examples = spark.createDataFrame([("live", made_up_key(rng)) for _ in range(200)] + [("live", "short")], "label string, value string")
    formats = secrets.learn_formats(texts, examples)
    one = documents(spark, [f"see {made_up_key(rng)}"]).select(secrets.find_secrets("text", formats).alias("spans")).first()
    assert [(s.kind, s.start, s.end) for s in one.spans] == [("format", 4, 36)]


def test_probabilities_add_up_and_tell_formats_apart():
    rng = random.Random(7)
    table = secrets.Automaton([made_up_key(rng) for _ in range(500)]).table()
    for logs, _, end in table:
        assert sum(map(math.exp, [*logs, end])) == pytest.approx(1, abs=0.1)
    assert len(table) < 60
    assert secrets.log_likelihood(made_up_key(rng), table) > secrets.log_likelihood("internationalisation/pages/today", table) + 50


def by_hand(text):
    found = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end(), "assign"))
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_report_against_plain_patterns(spark, tmp_path):
    hexes = "0123456789abcdef" * 3
    texts = [None, "", "token = \"" + hexes + "\"", "É PassWord:abc12 password: abcdef", "AKIA" + "Q7" * 8, "xAKIA" + "Q7" * 7, hexes + "G" + hexes[:23],
             "tokentoken='" + "a" * 24 + "' api_key = x/y+z=. toKen=abcdefgh", "secret" + " " * 5000 + ":" + " " * 5000 + "k" * 100_000, "passwd=\nabcdefg"]
    documents(spark, texts + texts).write.parquet(f"{tmp_path}/documents.parquet")
    for r in secrets_report(spark, str(tmp_path)).collect():
        want = by_hand(texts[r.doc_id % len(texts)] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[r.doc_id % len(texts)]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(w[1] == k for w in want) for k in range(3))
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_empty_table(spark):
    docs = documents(spark, []).withColumn("spans", F.lit(1))
    assert secrets.learn_formats(docs) == {}
    assert docs.select(secrets.find_secrets("text", {})).count() == 0

