"""Line deduplication, source divergence and the conversation trie against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest

from tezgah.llm import line_runs, prefix_trie, source_divergence

WHITE = " \t\n\x0b\x0c\r"
NOTICE = "All rights reserved by the makers"


def lower(s: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), s)


def made_up_documents(n: int = 120):
    """Lines that repeat within and across documents in several spellings, nulls, blanks and one long text."""
    rng = random.Random(7)
    lines = [NOTICE, f"  {NOTICE.upper()}\t", "short", "Ünïcode ÉCOLE line, twenty and more", "İ lines of twenty characters İ", "",
             *[f"A rather ordinary line number {i}" for i in range(60)]]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(n)]
    return list(enumerate([None, "", "\n", NOTICE, f"{NOTICE}\r\n{NOTICE}", *texts, "\n".join([*map(str, range(50_000)), NOTICE] * 4)]))


def dropped_by_hand(rows):
    def key(line):
        return lower(line.strip(WHITE))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i)]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("batches", [1, 5])
def test_common_lines_stay_once(spark, batches):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, h1 string")
    index = line_runs.LineIndex(f"lines_{uuid.uuid4().hex}")
    line_runs.load_corpus(docs, index, batches)
    got = line_runs.drop_common_lines(docs, index)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == sorted(dropped_by_hand(rows))


def test_line_runs_are_merged_and_batches_count_once(spark):
    index = line_runs.LineIndex(f"lines_{uuid.uuid4().hex}", fan_in=2)
    docs = lambda *ids: spark.createDataFrame([(i, NOTICE) for i in ids], "doc_id long, text string")
    assert line_runs.drop_common_lines(docs(1), index).first().n_dropped == 0
    for batch, ids in enumerate([(5,), (4, None), (3,), ()]):
        line_runs.add_batch(docs(*ids), index, batch)
        line_runs.add_batch(docs(*ids), index, batch)
    assert line_runs.runs(spark, index) == [(0, 3)]
    got = {r.doc_id: r.text for r in line_runs.drop_common_lines(docs(5, 4, 3, None, 9), index).collect()}
    assert got == {5: NOTICE, 4: "", 3: "", None: "", 9: ""}
    with pytest.raises(ValueError):
        line_runs.add_batch(docs(1), index, 9)


def divergences_by_hand(rows, least, top):
    terms = lambda s: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(s or ""))
    documents, counts, groups = Counter(), Counter(), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = terms(text)
        documents.update({(lang, t) for t in found})
        counts.update((lang, source, t) for t in found)
    for lang, sources in groups.items():
        kept = [t for (x, t), n in documents.items() if x == lang and n >= least]
        size = {s: sum(counts[lang, s, t] for t in kept) for s in sources}
        p = lambda n, whole: 1 + 10 ** 9 * (n + 5) // (whole + 5 * len(kept))
        share = {(s, t): p(counts[lang, s, t], size[s]) for s in sources for t in kept}
        overall = {t: p(sum(counts[lang, s, t] for s in sources), sum(size.values())) for t in kept}
        for s in sources:
            pairs = [(sum(abs(share[s, t] - share[o, t]) for t in kept), o) for o in sources - {s}]
            single = [(share[s, t] - overall[t], t) for t in kept if counts[lang, s, t] and share[s, t] > overall[t]]
            for part, found, limit in (("pair", pairs, None), ("term", single, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                yield from ((lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1))


@pytest.mark.parametrize("spill", [None, 2000])
def test_source_divergences(spark, monkeypatch, spill):
    rng = random.Random(3)
    words = ["the", "The", "Été", "été", "x1y", "naïve", "漢字", *[f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)]]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None]), " ".join(rng.choices(words, k=rng.randrange(30)))) for _ in range(300)]
    rows += [("de", "a", None), ("de", "b", "12 !"), ("en", "a", "long, " * 300_000), ("solo", "only", "one")]
    if spill:
        monkeypatch.setattr(source_divergence, "STRIPE_BYTES", spill)
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    got = sorted(map(tuple, source_divergence.divergences(docs, min_documents=5, top=10).collect()))
    assert got == sorted(divergences_by_hand(rows, 5, 10))
    assert source_divergence.divergences(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    import numpy as np

    total = np.array([9 * 10 ** 15 - 7])
    for n in (5, 123_456_789_012_345, 9 * 10 ** 15 - 7):
        assert source_divergence.share(np.array([n]), total)[0] == 1 + 10 ** 9 * n // int(total[0])


def trie_by_hand(convs):
    members = defaultdict(list)
    for c, turns in convs:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((c, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    first = {node: min((c for c, _ in m if c is not None), default=None) for node, m in members.items()}
    for node, m in members.items():
        ends = ",".join(map(str, sorted(c for c, n in m if n == len(node) and c is not None)))
        yield (first[node], len(node), first[node[:-1]] if node else None, len(m), len(children[node]), leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("small", [1, 7, 10_000])
def test_conversation_trie(spark, monkeypatch, small):
    # Made-up turns: shared beginnings, copies, no turns, nulls, and one long chain that others leave on the way.
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", "", None]))
    convs = [(i, [turn() for _ in range(rng.randrange(5))]) for i in range(150)]
    chain = [("user", str(i)) for i in range(60)]
    convs += [(1000 + i, chain[:i * 9]) for i in range(8)] + [(i, chain) for i in range(2000, 2040)] + [(3000, None), (None, chain[:3])]
    monkeypatch.setattr(prefix_trie, "_STRETCH", 16)
    table = spark.createDataFrame(convs, "conv_id long, turns array<struct<role: string, text: string>>")
    got = prefix_trie.prefix_trie(table, small).collect()
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got) == order(trie_by_hand(convs))
    if small > 7:
        assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
