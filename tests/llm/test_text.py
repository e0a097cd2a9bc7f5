import numpy as np
import pyarrow as pa

from tests.llm.samples import documents
from vitalis.llm.text import byte_slices, shingle_hashes, word_hashes


def test_equal_words_and_only_they_share_hashes():
    texts = [text for _, text in documents(3)]
    seen: dict[int, bytes] = {}
    for first, data, offsets in byte_slices(pa.array(texts), limit=700):
        words, at = word_hashes(data, offsets)
        for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
            own = (texts[first + k] or "").encode().lower().split()
            assert len(own) == b - a
            for word, value in zip(own, words[a:b].tolist()):
                assert seen.setdefault(value, word) == word
    assert len(set(seen.values())) == len(seen)


def test_shingles_of_short_texts():
    words = np.arange(1, 8, dtype=np.uint64)
    assert len(shingle_hashes(words, 5)) == 3
    assert len(shingle_hashes(words[:3], 5)) == 1
    assert len(shingle_hashes(words[:0], 5)) == 0


def test_order_of_blocks_counts_in_long_words():
    p, q = "p" * 64, "q" * 64
    orders = [p + q + q + p, q + p + p + q, p + p + q + q, p + q + p + q]
    _, data, offsets = next(byte_slices(pa.array([" ".join(orders)])))
    assert len(set(word_hashes(data, offsets)[0].tolist())) == len(orders)
