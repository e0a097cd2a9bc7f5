import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.samples import by_id, documents, table
from vitalis.llm import bpe, token_counts

ODD = ["a  b", " a ", "▁a▁▁b", "<s> </s> <unk> <0x0A>", "<|endoftext|>a<|startoftext|>", "İstanbul ΣΑΣ ß ﬁ", "é Å",
       "🧑🏽‍💻🇩🇪 ok", "\r\n\x00\x01\x85", "it's WE'LL 'd", "हिन्दी ภาษาไทย", "aaaaaaa", "!!!???...,,,1234"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    pieces = ["a", "b", "e", "th", "ing", " ", "  ", "\n", "▁", "é", "漢", "1", "'s", "😀", "-", "The"]
    mixed = ["".join(rng.choices(pieces, k=rng.randint(1, 80))) for _ in range(300)]
    texts = [text for _, text in documents(9)] + ODD + mixed
    return list(enumerate(texts))


def test_counts_equal_the_library(spark, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.resolve(None, token_counts.VOCABULARY_FILE))
    want = {k: (len(library.encode(text or "")),) for k, text in rows}
    assert by_id(table(spark, rows).select("doc_id", token_counts.count_tokens("text").alias("n")), "n") == want


def test_ids_and_texts_equal_the_library(spark, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    ids = {k: library.encode(text or "", add_special_tokens=False).ids for k, text in rows}
    want = {k: (own, library.decode(own, skip_special_tokens=False)) for k, own in ids.items()}
    encoded = table(spark, rows).select("doc_id", bpe.encode("text").alias("ids"))
    assert by_id(encoded.select("doc_id", "ids", bpe.decode("ids").alias("text")), "ids", "text") == want


def test_forgetting_words_changes_nothing(monkeypatch):
    path = bpe.resolve(None, bpe.VOCABULARY_FILE)
    text = " ".join(str(text) for _, text in documents(2))
    want = bpe.PrefixEncoder(path).encode(text)
    monkeypatch.setattr(bpe, "_KNOWN_CHARS", 10)
    monkeypatch.setattr(bpe, "_KNOWN_PAIRS", 1)
    small = bpe.PrefixEncoder(path)
    assert small.encode(text) == small.encode(text) == want and len(np.frombuffer(want, "<u4")) > 100


def test_empty_table(spark):
    empty = table(spark, [])
    assert empty.select(token_counts.count_tokens("text"), bpe.decode(bpe.encode("text"))).count() == 0
