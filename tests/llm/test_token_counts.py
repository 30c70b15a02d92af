"""Token counts equal those of the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, empty, odd_documents
from textlens.llm import token_counts
from textlens.llm.token_counts import TokenCounter, balanced, with_token_counts

BYTE_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("file", [BYTE_PAIRS, WORD_PAIRS])
def test_random_texts(monkeypatch, file):
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 30)
    monkeypatch.setattr(token_counts, "KEPT_PIECES", 50)
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as definition:
        counter = TokenCounter(definition.read())
    letters = [*map(chr, range(0x250)), "́", *"  　\xa0\x1c\x1f\x85" * 9, "一", "。",
               "\U0001f600", "<|endoftext|>", *" \n\t'sab12.J" * 20]
    rnd = random.Random(8)
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 120))) for _ in range(2000)]
    texts += ["x" * 999, "ab " * 500, " " * 99, None, ""]
    want = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert counter.count(pd.Series(texts, dtype=object)).tolist() == want
    assert len(counter.known) <= 50


def test_batches_are_balanced(monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 100)
    texts = ["one two " * 90, "", "x", *["short text"] * 40]
    batches = list(balanced(texts))
    assert max(sum(len(part) for _, part in batch) for batch in batches) < 210
    for row, text in enumerate(texts):
        assert "".join(part for batch in batches for r, part in batch if r == row) == text


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    counted = with_token_counts(docs, BYTE_PAIRS)
    assert counted.columns == [*docs.columns, "n_tokens"]
    library = Tokenizer.from_file(BYTE_PAIRS)
    assert all(r.n_tokens == len(library.encode(r.text or "").ids) for r in counted.collect())
    assert with_token_counts(docs, BYTE_PAIRS, target="row").columns == docs.columns
    assert with_token_counts(empty(spark), BYTE_PAIRS).count() == 0
