import random

import numpy as np

from tests.llm.samples import by_id
from vitalis.llm.language_id import character_runs, identify, smallest_places, train

SYLLABLES = {"xx": ["ka", "to", "mi", "ra", "no"], "yy": ["sch", "ein", "ung", "ver", "ach"], "zz": ["ñe", "ció", "lla", "que", "os"]}


def texts(n: int, seed: int = 0) -> list[tuple]:
    """Documents in made-up languages that differ in their syllables."""
    rng = random.Random(seed)
    out = []
    for k in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        out.append((k, " ".join(words).capitalize() + ".", lang))
    return out


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy_and_rejection(spark):
    odd = [(1000, None, "xx"), (1001, "", None), (1002, "123 -- !", "yy"), (1003, None, None)]
    model = train(docs(spark, texts(600) + odd), sample_docs=100)
    assert model.languages == ["xx", "yy", "zz"]
    other = [(2000 + k, "wuzzy blimp fjord gryph " * 20, None) for k in range(3)]
    held = texts(300, 1)
    got = by_id(docs(spark, held + odd + other).select("doc_id", identify("text", model).alias("f")), "f.lang", "f.score", "f.accepted")
    right = [got[k][0] == lang for k, _, lang in held]
    assert np.mean(right) > 0.99 and np.mean([got[k][2] for k, _, _ in held]) > 0.99
    assert all(got[k] == ("und", 0.0, False) for k, _, _ in odd)
    assert not any(got[k][2] for k, _, _ in other)
    assert all(0 <= score <= 1 for _, score, _ in got.values())


def test_probabilities_add_up(spark):
    model = train(docs(spark, texts(200)), sample_docs=50)
    context = character_runs(["kato"])[0][-1] >> np.uint64(16) << np.uint64(16)
    letters = np.unique(np.concatenate([r & np.uint64(0xFFFF) for r in model.runs]))
    total = np.exp(model.log_probabilities(context | letters)).sum(axis=0)
    assert (total <= 1.001).all() and (total > 0.9).all()


def test_no_labelled_text(spark):
    empty = docs(spark, [(1, None, "xx"), (2, "abc", None)])
    assert train(empty) is None
    assert [r.f.lang for r in empty.select(identify("text", None).alias("f")).collect()] == ["und", "und"]
    assert docs(spark, []).select(identify("text", train(docs(spark, texts(50))))).count() == 0


def test_runs_skip_everything_but_letters():
    runs, offsets = character_runs(["Ab, c", "", "é1"])
    last = "".join(chr(int(r) & 0xFFFF) for r in runs)
    assert [last[a:b] for a, b in zip(offsets[:-1], offsets[1:])] == [" ab c", " ", " é "]
    assert chr(int(runs[offsets[2] + 1]) >> 32 & 0xFFFF) == " "


def test_sample_is_ranked_in_parts(spark):
    rows = spark.range(20_000).selectExpr("if(id % 5 = 0, 'b', 'a') AS lang", "xxhash64(id) AS place")
    every = rows.collect()
    chosen = smallest_places(rows, 30)
    assert sorted(map(tuple, chosen.collect())) == [
        (lang, place) for lang in "ab" for place in sorted(r.place for r in every if r.lang == lang)[:30]]
    plan = smallest_places(rows, 2000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(lang") == 2  # by language and part, then by language
