"""Byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.sources.tables import read_table

#: How byte-level vocabularies cut a text before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longer words are merged with a heap, whose time does not grow with the square.
SHORT_WORD_BYTES = 256
#: Encoded words a task remembers, some 200 bytes each.
CACHED_WORDS = 400_000
NEVER = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letters by which a vocabulary file writes the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary of a ``tokenizer.json`` text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary, letters = parsed["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.first = [0] * 256
        for token, i in vocabulary.items():
            if len(token) == 1:
                self.first[letters[token]] = i
        self.merges = {}
        for rank, pair in enumerate(parsed["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank << 32 | vocabulary[left + right]
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.cache: dict[str, bytes] = {}

    def _merge_short(self, parts: list[int]) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until none is left.

        ``ranks`` holds the rank of each part with its right neighbour.
        """
        rank = self.merges.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            at = ranks.index(lowest)
            parts[at] = lowest & 0xFFFFFFFF
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, with the waiting pairs in a heap."""
        rank, n = self.merges.get, len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank(pair, NEVER), at) for at, pair in enumerate(zip(parts, parts[1:]))]
        heapq.heapify(heap)
        while heap and heap[0][0] < NEVER:
            lowest, at = heapq.heappop(heap)
            right = after[at]
            if parts[at] < 0 or right >= n or rank((parts[at], parts[right])) != lowest:
                continue
            parts[at], parts[right] = lowest & 0xFFFFFFFF, -1
            after[at] = after[right]
            if after[at] < n:
                before[after[at]] = at
                heapq.heappush(heap, (rank((parts[at], parts[after[at]]), NEVER), at))
            if before[at] >= 0:
                heapq.heappush(heap, (rank((parts[before[at]], parts[at]), NEVER), before[at]))
        return [p for p in parts if p >= 0]

    def _word(self, word: str) -> bytes:
        found = self.cache.get(word)
        if found is None:
            parts = [self.first[b] for b in word.encode("utf-8")]
            merge = self._merge_short if len(parts) <= SHORT_WORD_BYTES else self._merge_long
            found = np.array(merge(parts), "<u4").tobytes()
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            if len(parts) <= SHORT_WORD_BYTES:
                self.cache[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out, at, text = [], 0, text or ""
        for mark in self.marks.finditer(text):
            out += map(self._word, WORDS.findall(text[at:mark.start()]))
            out.append(self.special[mark[0]].to_bytes(4, "little"))
            at = mark.end()
        out += map(self._word, WORDS.findall(text[at:] if at else text))
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(self.pieces.__getitem__, tokens)).decode("utf-8", "replace")


def _map_column(df: DataFrame, tokenizer_file: str, source: str, target: str, kind: str,
                method: Callable[[BytePairCodec, object], object]) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = BytePairCodec(definition.value)
        for batch in batches:
            yield pd.Series([method(codec, x) for x in batch], dtype=object)

    work.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return df.withColumn(target, F.pandas_udf(work, kind)(source))


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """``df`` with a binary column of token ids (little-endian unsigned 32-bit).

    The vocabulary is read from ``tokenizer_file`` on Spark's driver and sent to
    the tasks; its size is fixed. Special tokens spelled out in a text become
    their own id. A null or empty text has no ids. A column already named as
    ``ids`` is replaced; all others stay.
    """
    return _map_column(df, tokenizer_file, text, ids, "binary", BytePairCodec.encode)


def decode_tokens(df: DataFrame, tokenizer_file: str, ids: str = "token_ids",
                  text: str = "text") -> DataFrame:
    """``df`` with the text that packed token ids stand for; null ids give ``''``."""
    return _map_column(df, tokenizer_file, ids, text, "string", BytePairCodec.decode)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    Uses ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, file).select("doc_id", "token_ids")
    return decode_tokens(encoded, file).select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
