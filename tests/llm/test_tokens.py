"""Token ids equal those of the tokenizers library, and files read back as written."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, empty, odd_documents
from textlens.llm.bpe import BytePairCodec, decode_tokens, encode_texts
from textlens.llm.token_files import WordEncoder, read_token_files, write_token_files
from textlens.session import new_table_path

BYTE_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_codec_matches_the_library_on_random_texts():
    library = Tokenizer.from_file(BYTE_PAIRS)
    with open(BYTE_PAIRS, encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    letters = [*map(chr, range(0x250)), "́", " ", "　", "一", "\U0001f600", "<|endoftext|>",
               *" \n'sab12" * 20]
    rnd = random.Random(4)
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 40))) for _ in range(2000)]
    for text in [*texts, "ab" * 2000 + "x" * 999, "the " * 5000]:
        want = library.encode(text, add_special_tokens=False).ids
        assert ids(codec.encode(text)) == want
        assert codec.decode(codec.encode(text)) == text


def test_words_match_the_library_on_random_texts():
    library = Tokenizer.from_file(WORD_PAIRS)
    with open(WORD_PAIRS, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), np.dtype("<u4"))
    letters = [*map(chr, range(0x21, 0x250)), *"\u0301\u030c\u0331ΣσςЖ一\U0001f600", *"JTYHWabcé ,.!'s_%\"" * 30, *" " * 200]
    rnd = random.Random(7)
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(6000)]
    for text in [*texts, "J\u030c H\u0331x T\u0308", "word,%%% Don't <|endoftext|>, <|ENDOFTEXT|>", "İstanbul Ñandú."]:
        assert ids(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids, text


def test_texts_come_back(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    coded = encode_texts(docs, BYTE_PAIRS)
    assert coded.columns == [*docs.columns, "token_ids"]
    back = decode_tokens(coded.withColumnRenamed("text", "before"), BYTE_PAIRS).select("before", "text")
    assert all((r.before or "") == r.text for r in back.collect())
    assert encode_texts(empty(spark), BYTE_PAIRS).count() == 0


def test_files_hold_all_documents_in_order(spark):
    rows = [*odd_documents(), *((k, f"Text {k}, it's <|endoftext|> {'é' * k}", None, None, 0, "") for k in range(50))]
    folder = new_table_path(spark, "test_tokens")
    shards = write_token_files(spark.createDataFrame(rows, SCHEMA), WORD_PAIRS, 2, folder)
    found = read_token_files(shards, folder).orderBy("start").collect()
    library = Tokenizer.from_file(WORD_PAIRS)
    want = [(r[0], [*library.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows]
    assert sorted(((r.doc_id, ids(r.token_ids)) for r in found), key=str) == sorted(want, key=str)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)
    assert read_token_files(write_token_files(empty(spark), WORD_PAIRS, 2, folder), folder).count() == 0
