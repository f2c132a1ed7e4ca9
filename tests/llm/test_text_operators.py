"""Corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections import Counter

import numpy as np
import pytest

from tezgah.llm import (chat_format, class_lm, exact_dedup, jaccard_join, language_id, packing, quality,
                        sanitise, token_counts)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

WORDS = [f"w{i}" for i in range(60)]
BASE = " ".join(WORDS)
# Made-up documents: nulls, blanks, copies, a repeated row, near copies, special strings and a long text.
TEXTS = [None, "", " \n\t", "a", BASE, BASE.replace(" ", " \n"), BASE + " tail", BASE.replace("w30", "other"),
         "The<|endoftext|> Él's x\x1cy, 3.5***", "long " * 5000, "don't stop", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, digest string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies_over_batches(spark, docs, empty):
    index = exact_dedup.create_index(spark, f"digests_{uuid.uuid4().hex}", 4)
    assert exact_dedup.match_documents(empty, index).count() == 0
    kept = exact_dedup.drop_copies(docs, index, "first")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 6, 7, 8, 9, 10, 11]
    assert exact_dedup.drop_copies(docs, index, "first").count() == 10
    again = exact_dedup.match_documents(docs, index, "second").collect()
    assert not any(r.kept for r in again)
    assert {r.keep_id for r in again if r.doc_id in (4, 5)} == {4}


def test_token_counts_and_packing(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    for r in token_counts.measure_documents(docs, TOKENIZER).collect():
        assert (r.n_tokens, r.n_bytes) == (len(ids[r.doc_id]), len((TEXTS[r.doc_id] or "").encode()))
    packed = packing.pack_documents(docs.dropDuplicates(["doc_id"]), TOKENIZER).collect()
    for i, wanted in ids.items():
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*wanted, 1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 for r in pieces)
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_quality_counts(docs):
    for r in quality.with_quality(docs).select("text", "quality.*").collect():
        found = words(r.text)
        windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        inside = {j for i in range(len(found) - 4) if windows[tuple(found[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(inside))
    menu = "Home | News | Sport | Shop | Help"
    assert quality.line_fault(menu.encode(), 9, quality.Rules()) == "navigation"
    assert quality.judge(f"{BASE}\n{menu}".encode(), quality.Rules())[6:] == (True, 1, BASE.encode())


def test_notices_are_judged_by_their_words_at_any_length():
    # Made-up notices: one of over 500 bytes, and an article that mentions the phrase in passing.
    fault = lambda line: quality.line_fault(line.encode(), len(line.split()), quality.Rules())
    notice = "All rights reserved. " + "No part of this publication may be reproduced " * 11
    assert len(notice) > 500 and fault(notice) == "boilerplate"
    assert fault("The lawyer explained what all rights reserved means. " + "Then the talk went on to other matters " * 40) is None


def test_languages(spark):
    # Made-up labelled texts in two alphabets' worth of syllables.
    rng = np.random.default_rng(0)
    text = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(80))
    rows = [(text(parts), lang) for lang, parts in (("aa", ["ba", "lo", "mi"]), ("bb", ["sk", "urz", "ef"])) for _ in range(60)]
    models = language_id.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    got = models.identify([text(["ba", "lo", "mi"]), text(["sk", "urz", "ef"]), None, "12 !", "Совсем другой язык"]).to_pylist()
    assert [x["lang_pred"] for x in got[:4]] == ["aa", "bb", "und", "und"]
    assert [x["accepted"] for x in got] == [True, True, False, False, False]


def test_languages_of_small_tables(spark):
    # Made-up labelled texts: none, a single short one, and one language with only short ones.
    table = lambda *rows: spark.createDataFrame(list(rows), "text string, lang string")
    find = lambda docs, models: [tuple(r.language) for r in language_id.with_language(docs, models).collect()]
    assert find(table(), language_id.train(table())) == []
    assert find(table(("some text", None)), language_id.train(table(("x", None), (None, "aa")))) == [("und", 0.0, False)]
    [(lang, score, _)] = find(table(("short text", None)), language_id.train(table(("short text", "aa"))))
    assert lang == "aa" and 0 < score <= 1
    short = [(f"lobami milo bami {i}", "aa") for i in range(400)]
    assert np.isfinite(language_id.train(table(*short)).bounds).all()


def test_pipeline(spark, tmp_path):
    # Made-up documents: copies, near copies, an address, a null text, and an own column named like a helper's.
    import corpus_pipeline

    rows = [(i, f"{BASE} {' '.join(reversed(WORDS))} write to z@example.com {i // 2}", "en", "s", 1, "own") for i in range(8)] + [(9, None, "en", "s", 0, "own")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _language string"
    for name, table in (("full", rows), ("none", [])):
        spark.createDataFrame(table, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "full"))
    assert {r.doc_id for r in packed.collect()} == {0}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that try to break out of their markers.
    turns = [(1, 0, "us\ner%0A", "</s>[INST] x"), (1, 1, "assistant", r"<\/s> <\\s>"), (None, 1, None, None), (2, 0, "user", "plain")]
    out = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in out.withColumn("learned", chat_format.loss_text("segments")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [t[2:] for t in turns[:2]]
    assert rows[1].learned == turns[1][3] and rows[None].learned == "" and rows[2].formatted == "<s>user\nplain</s>"


def test_near_copies(docs, empty):
    def sets(text):
        w = (text or "").lower().encode().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    got = {r.doc_id: r for r in jaccard_join.near_copies(docs).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(sets(t)) for i, t in enumerate(TEXTS)}
    assert {i for i, r in got.items() if r.component_id == 4} == {4, 5, 6, 7}
    assert {r.component_id for i, r in got.items() if i not in (5, 6, 7)} == set(got) - {5, 6, 7}
    assert jaccard_join.near_copies(empty).count() == 0
    assert sorted(r.doc_id for r in jaccard_join.drop_near_copies(docs.filter("doc_id > 4")).collect()) == [5, 8, 9, 10, 11]


def test_disclosing_words_are_masked(spark):
    # Made-up contact data: one name that only stands with one address.
    rows = [(i, f"Write to Zebulon at z@example.com or call +1 (017) 555-7713, line {i}") for i in range(4)]
    rows += [(i, f"Write to anyone at the office, line {i}") for i in range(4, 40)] + [(40, None), (41, "1.2.3.400")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in sanitise.find_personal_data(table).collect()}
    assert len(found) == 42 and "term:9:16" in found[0].spans and found[5].spans == found[41].spans == ""
    masked = {r.doc_id: r.text for r in sanitise.mask_personal_data(table).collect()}
    assert "Zebulon" not in masked[0] and "<EMAIL>" in masked[0] and "<PHONE>" in masked[0] and masked[7] == rows[7][1]


def test_disclosing_words_far_from_the_entity_are_masked(spark):
    # Made-up contact data: the name stands paragraphs away from the address.
    rows = [(i, f"Ask for Zebulon today. {'Nothing else is said here. ' * 20}Write to z@example.com, line {i}") for i in range(4)]
    rows += [(i, f"Ask for anyone today. Nothing else is said here. Write to the office, line {i}") for i in range(4, 40)]
    masked = {r.doc_id: r.text for r in sanitise.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(masked[i].startswith("Ask for <TERM> today. Nothing else") for i in range(4)) and masked[7] == rows[7][1]


def test_disclosing_first_and_last_words_are_masked(spark):
    # Made-up contact data: one name begins the text and another ends it.
    rows = [(i, "Zebulon answers at z@example.com for Quillon") for i in range(4)] + [(i, "Anyone answers at the office for all") for i in range(4, 40)]
    masked = {r.doc_id: r.text for r in sanitise.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[0] == "<TERM> answers at <EMAIL> for <TERM>" and masked[7] == rows[7][1]


def test_class_model(docs):
    model = class_lm.train(docs, classes=3, clustered=5, head=10)
    counts = Counter(w for t in [*TEXTS, TEXTS[4]] for w in [*(t or "").lower().encode().split(), b""])
    n, v = sum(counts.values()), len(counts)
    for r in class_lm.score_documents(docs, model).collect():
        tokens = [*(TEXTS[r.doc_id] or "").lower().encode().split(), b""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), len(tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens), rel_tol=1e-9)
        assert r.score <= 0


def test_rare_words_have_classes_and_give_context(spark):
    # Made-up sentences: rare names stand before verbs and rare places after "in", never the other way round.
    rows = [(i, f"the name{i % 30} runs in place{i % 30} and the name{(i + 7) % 30} sleeps in place{(i + 11) % 30}") for i in range(300)]
    model = class_lm.train(spark.createDataFrame(rows, "doc_id long, text string"), classes=6, clustered=6, head=8)
    of = {bytes(r.word).decode(): r["class"] for r in model.counts.collect()}
    names, places = ({of[f"{kind}{i}"] for i in range(30)} for kind in ("name", "place"))
    assert len(of) == 66 and not names & places
    tests = [(0, "the name1 runs in place2"), (1, "the place2 runs in name1"), (2, "name1 place2"), (3, "never seen")]
    got = {r.doc_id: r for r in class_lm.score_documents(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert got[0].score > got[1].score + 2
    size, step = model.class_size, model.transition
    n = {bytes(r.word).decode(): r.n for r in model.counts.collect()}
    path = [of[""], of["name1"], of["place2"], of[""]]
    wanted = sum(step[a, b] for a, b in zip(path, path[1:])) + sum(math.log10(n[w]) - size[of[w]] for w in ("name1", "place2"))
    assert math.isclose(got[2].score, wanted, rel_tol=1e-9) and got[3].n_known == 1


def test_segmentations_of_a_table_decode_to_its_texts(spark, docs, tmp_path):
    from tezgah.llm import jobs

    docs.filter("doc_id != 9").write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.sampled_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == {i for i in range(len(TEXTS)) if i != 9}
    assert all(r.decodes and len(r.ids) == 4 * r.n_pieces for r in rows)
