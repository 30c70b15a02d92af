"""Exact token counts of whole texts, without keeping a single token."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.sources.tables import read_table

#: Characters that the tokenizer gets at once, however many texts they come from.
BATCH_CHARS = 1 << 20
#: Counts a task remembers, by piece of at most so many characters.
KEPT_PIECES, KEPT_CHARS = 1_000_000, 64
#: White space and what follows it up to the next white space. U+001C to U+001F are
#: white space to Python, but not to tokenizers.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Where a long text can be cut: before white space that follows other text.
CUTS = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")


def parts_of(text: str) -> Iterator[str]:
    """A text in parts of about ``BATCH_CHARS``, cut where no token can cross."""
    at = 0
    while at < len(text):
        cut = CUTS.search(text, at + BATCH_CHARS)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def balanced(texts: Iterable[str]) -> Iterator[list[tuple[int, str]]]:
    """Batches of (row, part of its text) that hold nearly the same number of characters."""
    batch, size = [], 0
    for row, text in enumerate(texts):
        for part in parts_of(text):
            batch.append((row, part))
            size += len(part)
            if size >= BATCH_CHARS:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


class TokenCounter:
    """Counts with the tokenizers library, which sees every distinct piece of text once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _learn(self, pieces: list[str]) -> None:
        coded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self.known.update(zip(pieces, map(len, coded)))

    def count(self, texts: pd.Series) -> np.ndarray:
        """The number of tokens of every text; a null text has none."""
        totals = np.zeros(len(texts), dtype=np.int64)
        for batch in balanced(text or "" for text in texts):
            pieces = [PIECES.findall(part) for _, part in batch]
            fresh = set().union(*pieces).difference(self.known)
            self._learn(list(fresh))
            for (row, _), found in zip(batch, pieces):
                totals[row] += sum(map(self.known.__getitem__, found))
            oldest = islice(self.known, max(len(self.known) - KEPT_PIECES, 0))
            for piece in {*oldest, *(p for p in fresh if len(p) > KEPT_CHARS)}:
                del self.known[piece]
        return totals


def with_token_counts(df: DataFrame, tokenizer_file: str, text: str = "text",
                      target: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of every whole text, as the tokenizers library gives it.

    ``tokenizer_file`` is a ``tokenizer.json`` whose tokens never cross from a
    character into the white space after it, which holds for byte-level BPE and for
    tokenizers that drop white space. No tokens are added, texts are neither cut
    short nor padded, and special tokens spelled out in a text count as one. A null
    or empty text has 0. A column already named as ``target`` is replaced; all
    others stay.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(definition.value)
        for batch in batches:
            yield pd.Series(counter.count(batch))

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return df.withColumn(target, F.pandas_udf(count, "bigint")(text))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Uses ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
