"""Small made-up documents with copies, edits, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def prose(seed: int, words: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(words)]


def odd_documents() -> list[tuple]:
    """Null and empty texts, null and repeated ids, repeated rows, one very long text.

    The column ``row`` clashes with a name that operators use themselves.
    """
    long = " ".join(prose(1, 40_000))
    texts = [(900, None), (901, ""), (902, " \n\t"), (None, "one two"), (None, None), (903, "x"),
             (904, "same id, one text"), (904, "same id, another text"), (905, "twice"), (905, "twice"),
             (906, long)]
    return [(i, t, None, None, None, "r") for i, t in texts]


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
