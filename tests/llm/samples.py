"""Small made-up documents with odd rows, and table builders for the tests."""

import random

SPACES = " \t\n\x0b\x0c\r"
WORDS = ["the", "of", "River", "stone", "água", "漢字", "x" * 30, "3.14", "end.", "#tag", "I'll", "naïve"]


def documents(seed: int = 0, n: int = 60) -> list[tuple[int, str | None]]:
    """(doc_id, text): random words in lines, with copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=40))
    shared = "All rights reserved.  "
    texts: list[str | None] = [None, "", " \t ", "\n\n", "one", "a b c d", "x" * 5000, "ab" * 900, "word " * 400]
    while len(texts) < n:
        lines = [" ".join(rng.choices(WORDS, k=rng.randint(1, 15))) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.5:
            lines.insert(rng.randint(0, len(lines)), rng.choice([shared, shared.upper(), "\t" + shared]))
        if rng.random() < 0.3:
            lines.append(passage)
        texts.append("\n".join(lines))
        if rng.random() < 0.3:
            texts.append(texts[-1])
        if rng.random() < 0.3:
            texts.append(texts[-2 if texts[-1] == texts[-2] else -1] + " more")
    rng.shuffle(texts)
    return list(enumerate(texts))


def table(spark, rows, clashing: str = ""):
    """A documents table; ``clashing`` names further columns, to be ignored or passed on."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for name in clashing.split():
        df = df.selectExpr("*", f"'own' AS {name}")
    return df


def by_id(df, *columns) -> dict:
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found
