"""Passages, quality, mixing, licences and shards on small made-up documents."""

from __future__ import annotations

import random
import re

from tests.llm.rows import SCHEMA, empty, odd_documents, prose
from textlens.llm.licenses import MIN_TEMPLATE_SHARE, TEMPLATES, find_licenses, telling_words
from textlens.llm.mixing import fit_rates, mix_documents, mixing_rates
from textlens.llm.passages import _texts_of, remove_repeated_passages, repeated_passages
from textlens.llm.quality import judge_quality, keep_good_texts
from textlens.llm.sharding import shard_documents


def frame(spark, texts: list[str], lang: str = "en"):
    rows = [(k, t, lang, "a", len(t), "r") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + odd_documents(), SCHEMA)


def test_a_passage_stays_in_one_document(spark):
    shared, short = prose(7, 51), prose(8, 29)
    texts = [" ".join(prose(20 + k, 60 + k) + (shared if k < 6 else short) + prose(50 + k, 40)) for k in range(12)]
    docs = frame(spark, texts)
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} | {r.first_doc_id for r in found} == set(range(6))
    assert len({r.component for r in found}) == 1 and {r.n_words for r in found} == {51}
    left = remove_repeated_passages(docs)
    assert left.columns == docs.columns
    after = {r.doc_id: r.text for r in left.collect()}
    assert sum(" ".join(shared) in (t or "") for t in after.values()) == 1
    assert all(after[k] == texts[k] for k in range(6, 12))
    assert repeated_passages(empty(spark)).count() == 0


def test_passages_with_changed_words_are_found_whole(spark):
    texts, sizes = [], [(60, [29]), (80, [40]), (100, [33, 66]), (150, [37, 75, 112])] * 5
    for k, (size, changes) in enumerate(sizes):
        passage = prose(400 + k, size)
        for copy in range(2):
            for at in changes:
                passage[at] = f"name{copy}x{at}"
            texts.append(" ".join([*prose(500 + 2 * k + copy, 40), f"a{copy}", *passage, f"b{copy}",
                                   *prose(600 + 2 * k + copy, 40)]))
    found = repeated_passages(frame(spark, texts)).collect()
    assert sorted((min(r.doc_id, r.first_doc_id) // 2, r.n_words) for r in found) == [
        (k, size) for k, (size, _) in enumerate(sizes)]


def test_near_copies_are_found_among_texts_with_pieces_of_them(spark):
    rnd, texts, passages = random.Random(11), [], [prose(700 + k, 100) for k in range(20)]
    for k, passage in enumerate(passages):
        for copy in range(2):
            words = list(passage)
            if copy:
                words[33], words[66] = "changed", "words"
            texts.append(" ".join(prose(800 + 2 * k + copy, 40) + words + prose(900 + 2 * k + copy, 40)))
    for k in range(100):
        pieces = []
        for passage in passages:
            size = rnd.randint(20, 45)
            at = rnd.randint(0, 100 - size)
            pieces += passage[at:at + size] + prose(rnd.randrange(10 ** 9), 30)
        texts.append(" ".join(pieces))
    found = repeated_passages(frame(spark, texts)).collect()
    pairs = {frozenset((r.doc_id, r.first_doc_id)) for r in found if r.n_words >= 95}
    assert pairs >= {frozenset((2 * k, 2 * k + 1)) for k in range(20)}


def test_texts_that_share_more_than_the_first_of_them_has(spark):
    core, left, right = prose(301, 30), prose(302, 20), prose(303, 20)
    own = [prose(310 + k, 40) for k in range(14)]
    middles = [core, core, core, left + core, left + core, core + right, core + right]
    texts = [" ".join([*own[2 * k], f"before{k}", *middle, f"after{k}", *own[2 * k + 1]])
             for k, middle in enumerate(middles)]
    found = repeated_passages(frame(spark, texts)).collect()
    assert {frozenset((r.doc_id, r.first_doc_id)) for r in found} == {frozenset((3, 4)), frozenset((5, 6))}
    assert len({r.component for r in found}) == 2
    # Paragraphs need only be alike, so a passage can hold a few differing words at its ends.
    assert all(50 <= r.n_words <= 54 for r in found)


def test_unwanted_texts_are_left_out_before_a_shuffle(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) as row", "id as doc_id", "cast(id as string) as text")
    wanted = rows.where("doc_id % 5 = 0").select("row")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if too many texts were wanted to send their keys everywhere
    try:
        kept = _texts_of(rows, wanted)
        found = {r.doc_id for r in kept.collect()}
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert found >= set(range(0, 20_000, 5)) and len(found) < 7_000
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_text_statistics_match_a_plain_count(spark):
    texts = ["a b c d e " * 3 + "f", "one\ntwo\none\n\n \none", "x" * 5, " ".join(["and"] * 40),
             "#1 $2 é ü\n" * 4, " ".join(prose(3, 80))]
    found = {r.doc_id: r for r in judge_quality(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_outliers_go_and_clean_texts_stay(spark):
    clean = [" ".join(prose(1000 + k, 40 + k)) for k in range(150)]
    junk = [" ".join(w + "$$$" for w in prose(2000 + k, 80)) for k in range(20)]
    kept = keep_good_texts(frame(spark, clean + junk))
    assert {r.doc_id for r in kept.collect()} - {906} == set(range(150))
    assert judge_quality(empty(spark)).count() == 0


def test_a_small_source_is_judged_with_its_whole_language(spark):
    rows = [(k, " ".join(prose(1000 + k, 40 + k)), "en", "large", 0, "r") for k in range(150)]
    rows += [(200 + k, " ".join(w + "$$$" for w in prose(2000 + k, 80)), "en", "small", 0, "r") for k in range(20)]
    rows += [(300, " ".join(w + "$$$" for w in prose(3000, 80)), "de", "single", 0, "r")]
    kept = keep_good_texts(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == set(range(150))


def test_rates_meet_the_targets(spark):
    rows = spark.createDataFrame([(100, [0.9, 0.1]), (50, [0.2, 0.8]), (50, [0.0, 1.0])] * 20,
                                 "tokens bigint, posterior array<double>")
    rated = fit_rates(rows, [1500.0, 500.0], 5.0).collect()
    for k, target in enumerate((1500, 500)):
        assert abs(sum(r.tokens * r.rate * r.posterior[k] for r in rated) - target) < 20
    assert min(r.rate for r in rated) >= 0


def test_mix_thins_out_toxic_texts(spark):
    words = prose(5, 60)
    texts = [" ".join(random.Random(k).choices(words, k=50) + ["vile"] * (k % 4 == 0)) for k in range(400)]
    labels = spark.createDataFrame([*((k, 1, int(k % 4 == 0)) for k in range(200)), (None, 1, 1), (3, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    docs = frame(spark, texts)
    kept = {r.doc_id for r in mix_documents(docs, labels).collect()}
    held_out = range(200, 400)
    assert all(k in kept for k in held_out if k % 4)
    assert sum(k in kept for k in held_out if k % 4 == 0) < 10
    assert mixing_rates(empty(spark), labels).count() == 0
    assert mixing_rates(docs, labels.limit(0)).count() == docs.count()


def test_licences_are_found_and_other_lines_left(spark):
    texts = [" ".join(prose(k, 30)) + "\n" + line for k, line in enumerate(
        ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0!",
         "this work is licensed under the gnu general public license, version 3", "Licensed fishing is allowed here.",
         "The public may enter the domain."] + [" ".join(prose(900 + k, 12)) for k in range(60)])]
    found = {(r.doc_id, r.paragraph): r.family for r in find_licenses(frame(spark, texts)).collect()}
    assert found == {(0, 1): "mit", (1, 1): "apache", (2, 1): "gpl"}
    assert find_licenses(empty(spark)).count() == 0


def test_confirmable_notices_hold_a_telling_word():
    telling, rnd = telling_words(), random.Random(3)
    for template in sum(TEMPLATES.values(), []):
        own = sorted(set(re.findall(r"[a-z0-9]+", template.lower())))
        fewest = min(n for n in range(1, len(own) + 1) if n / len(own) >= MIN_TEMPLATE_SHARE)
        for _ in range(200):
            part = " ".join(rnd.sample(own, fewest))
            assert any(word in part for word in telling), (template, part)


def test_wrapped_licence_notices_are_found(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction, including without limitation the rights\n"
               "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
               "copies of the Software, and to permit persons to whom the Software is\n"
               "furnished to do so, subject to the following conditions:",
        "bsd": "Redistribution and use in source and binary forms, with or without\n"
               "modification, are permitted provided that the following conditions are met:",
        "gpl": "This program is free software: you can redistribute it and/or modify\n"
               "it under the terms of the GNU General Public License as published by\n"
               "the Free Software Foundation, either version 3 of the License, or\n"
               "(at your option) any later version."}
    texts = [f"{' '.join(prose(k, 30))}\n\n{notice}\n\nend" for k, notice in enumerate(notices.values())]
    texts += ["\n".join(" ".join(prose(900 + 3 * k + line, 12)) for line in range(3)) for k in range(60)]
    found = sorted((r.doc_id, r.paragraph, r.family) for r in find_licenses(frame(spark, texts)).collect())
    assert found == [(k, 2, family) for k, family in enumerate(notices)]


def test_shards_are_even_and_slots_gapless(spark):
    docs = frame(spark, [" ".join(prose(k, 30 + k % 50)) for k in range(400)] + ["same text"] * 300)
    rows = shard_documents(docs.where("doc_id is null or doc_id <> 906"), 8).collect()
    assert len(rows) == docs.count() - 1
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.1 * max(sizes)
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shard_documents(empty(spark)).count() == 0
