import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import by_id, documents, table
from vitalis.llm import repeated_passages
from vitalis.llm.repeated_passages import remove_repeated_passages, window_ranks


def expected(rows, size):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for k in range(len(data) - size + 1):
            window = data[k:k + size]
            if window in seen:
                gone[k + 1:k + size + 1] = True
            seen.add(window)
        runs = int((gone[1:] & ~gone[:-1]).sum())
        out[doc_id] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone[1:-1]]))
    return out


@pytest.mark.parametrize("size", [100, 64])
def test_matches_every_window(spark, size):
    rows = documents(11, 90) + [(500, "abc" * 100), (501, "q" * 99), (502, "q" * 99), (503, "q" * 101)]
    got = by_id(remove_repeated_passages(table(spark, rows, "n_bytes spans"), size), "n_bytes", "n_removed", "n_spans", "kept")
    assert {k: (*v[:3], bytes(v[3])) for k, v in got.items()} == expected(rows, size)


def test_common_phrase_in_different_surroundings(spark, monkeypatch):
    rng = random.Random(3)
    phrase, ends = "Please read the terms of use before you go on to the next page of this site.", ["x" * 30, "y" * 30, "é" * 15]
    rows = [(k, "".join(rng.choices("abcdef ", k=90)) + phrase + rng.choice([*ends, "".join(rng.choices("ghij ", k=60))]))
            for k in range(900)] + [(900, phrase * 9), (901, "a" * 700)]
    split = []
    found = repeated_passages.crowded_anchors
    monkeypatch.setattr(repeated_passages, "_BATCH_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "crowded_anchors", lambda *args: split.append(found(*args)) or split[-1])
    got = by_id(remove_repeated_passages(table(spark, rows)), "n_bytes", "n_removed", "n_spans", "kept")
    assert len(split[0])  # no task holds all text around the phrase
    assert {k: (*v[:3], bytes(v[3])) for k, v in got.items()} == expected(rows, 100)


def test_missing_and_repeated_ids(spark):
    text = " ".join(map(str, range(80)))
    assert remove_repeated_passages(table(spark, [])).count() == 0
    rows = remove_repeated_passages(table(spark, [(None, text), (3, text), (3, text + "!"), (9, None)])).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, len(text), len(text)]


def test_sorts_only_stretches_that_may_hold_new_repeats(monkeypatch):
    rng = random.Random(5)
    copied, alone, text = (bytes(rng.choices(b"abcdefgh", k=k)) for k in (130, 140, 150))
    rows = [*((1, k, copied) for k in range(40)), (2, 50, alone), (3, 51, text[:120]), (3, 52, text[10:]), (4, 53, b"q" * 103)]
    batch = pa.RecordBatch.from_pylist([
        {"anchor": anchor, "doc_id": doc_id, "text_id": 7, "start": 5, "size": len(data), "bytes": data} for anchor, doc_id, data in rows])
    ranks, sizes = repeated_passages.window_ranks, []
    monkeypatch.setattr(repeated_passages, "window_ranks", lambda text, size: sizes.append(len(text)) or ranks(text, size))
    found = [tuple(r.values()) for part in repeated_passages._covered(100)(iter([batch])) for r in part.to_pylist()]
    assert sorted(found) == [*((k, 7, 5, 130) for k in range(1, 40)), (52, 7, 5, 110), (53, 7, 6, 102)]
    assert sum(sizes) == 120 + 140 + 103


def test_ranks_sort_windows():
    text = np.frombuffer(b"abracadabra" * 30 + b"abc", np.uint8)
    raw = text.tobytes() + bytes(40)
    ranks = window_ranks(text, 40)
    windows = [raw[k:k + 40] for k in range(len(text) - 40)]
    order = {w: k for k, w in enumerate(sorted(set(windows)))}
    own = np.unique(ranks[:len(windows)], return_inverse=True)[1]
    assert own.tolist() == [order[w] for w in windows]
