"""Flat token-id files with document offsets, for memory-mapped training readers.

Each range of documents is a shard of three files that share a name: ``.bin``
holds the ids as unsigned integers, 16 bits wide if the vocabulary allows and
else 32; ``.idx`` the 64-bit offsets of its documents, one more than there are
documents; ``.doc`` their 64-bit ids, the smallest such integer standing for
null. A table lists the shards with their width and first token.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from string import punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.llm.bpe import byte_letters
from textlens.llm.files import new_file, open_folder
from textlens.session import new_table_path, write_table
from textlens.sources.tables import read_table

#: Encoded words a task remembers, some 200 bytes each.
CACHED_WORDS = 1_000_000
PUNCTUATION = punctuation.encode()
NO_ID = np.iinfo(np.int64).min


def is_latin(word: str) -> bool:
    """Whether a word is all Latin letters that stay single letters when lowered."""
    return word.isalpha() and max(word) < "\u0250" and "\u0130" not in word


class WordEncoder(dict):
    """Encodes texts word by word, and remembers the packed ids of every word.

    Right for byte-level tokenizers that drop white space and cut words before
    punctuation. If the tokenizer lowers all letters, Latin words share the ids of
    their lower-case form, which needs no normalizing. All else is left to the
    tokenizer, as other letters can combine before they are lowered.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype = Tokenizer.from_str(definition), dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.folds_case = '"Lowercase"' in definition
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, word: bytes) -> bytes:
        text, stem = word.decode(), word.rstrip(PUNCTUATION)
        if self.folds_case and is_latin(text):
            if (lowered := text.lower()) == text:
                found = self._packed(t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.letters)))
            else:
                found = self[lowered.encode()]
        elif stem != word and is_latin(stem.decode()):
            found = self[stem] + self[word[len(stem):]]
        else:
            found = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = found
        return found

    def _packed(self, ids: Iterable[int]) -> bytes:
        return np.fromiter(ids, self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; a null text has none."""
        if len(self) > CACHED_WORDS:
            for word in list(islice(self, CACHED_WORDS // 2)):
                del self[word]
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


@lru_cache(maxsize=1)
def _encoder(definition: str, dtype: np.dtype) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share its words."""
    return WordEncoder(definition, dtype)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) into shards under ``folder``, in order of ``doc_id``.

    Returns one row per shard: ``shard, name, width, n_documents, n_tokens,
    first_token``. The last is the number of tokens in all shards before, a
    running sum over the shards' own counts. ``end_id`` closes every document; a
    null or empty text has nothing else. Null ids come first, and rows that
    repeat an id are ordered by their text's hash. An empty table has no shards.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    from tokenizers import Tokenizer

    width = 2 if max(end_id, Tokenizer.from_str(text).get_vocab_size() - 1) < 1 << 16 else 4
    definition = docs.sparkSession.sparkContext.broadcast(text)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        dtype = np.dtype(f"<u{width}")
        encoder, end = _encoder(definition.value, dtype), np.array([end_id], dtype).tobytes()
        lengths, ids = [], []
        with new_file(folder, ".bin") as (name, out):
            for batch in chain([first], batches):
                ids.append(batch["doc_id"].fillna(NO_ID).to_numpy("<i8"))
                for coded in map(encoder.encode, batch["text"]):
                    out.write(coded)
                    out.write(end)
                    lengths.append(len(coded) // width + 1)
        system, path = open_folder(folder)
        stem = f"{path}/{name.removesuffix('.bin')}"
        for suffix, values in ((".idx", np.cumsum([0, *lengths], dtype="<u8")),
                               (".doc", np.concatenate(ids))):
            with system.open_output_stream(stem + suffix) as out:
                out.write(values.tobytes())
        yield pd.DataFrame({"shard": [TaskContext.get().partitionId()],
                            "name": [name.removesuffix(".bin")], "width": [width],
                            "n_documents": [len(lengths)], "n_tokens": [sum(lengths)]})

    order = ["doc_id", "text_hash"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    shards = write_table(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(
            write, "shard int, name string, width int, n_documents bigint, n_tokens bigint"),
        "token_shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Every document of ``shards``: ``doc_id, start, n_tokens, token_ids``.

    ``start`` counts the tokens of all documents before it and ``token_ids``
    holds little-endian unsigned 32-bit integers. A shard is one task, which maps
    its files into memory and copies one document at a time.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)

        def mapped(name: str, dtype: str) -> np.ndarray:
            with system.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        for shard in chain.from_iterable(b.itertuples() for b in batches):
            tokens = mapped(f"{shard.name}.bin", f"<u{shard.width}")
            offsets = mapped(f"{shard.name}.idx", "<u8").astype(np.int64)
            ids = mapped(f"{shard.name}.doc", "<i8")
            for at in range(0, len(ids), 1000):
                some = range(at, min(at + 1000, len(ids)))
                part = pd.Series(ids[some.start:some.stop])
                yield pd.DataFrame({
                    "doc_id": part.astype("Int64").mask(part == NO_ID),
                    "start": offsets[some.start:some.stop] + shard.first_token,
                    "n_tokens": np.diff(offsets[some.start:some.stop + 1]),
                    "token_ids": [tokens[offsets[k]:offsets[k + 1]].astype("<u4").tobytes()
                                  for k in some]})

    dealt = write_table(shards, "token_shard_list")
    return dealt.repartition(max(dealt.count(), 1), "shard").mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in its token files.

    Uses ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, and ends
    each document with id 2.
    """
    folder = new_table_path(spark, "token_files")
    shards = write_token_files(
        read_table(spark, data_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, folder)
    return read_token_files(shards, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
