"""How far the sources of a corpus differ in their words, language by language.

Each task folds whole documents into stripes: a term with the number of its
documents and its count in every source. A task whose stripes outgrow its
memory hands them on and starts anew. Stripes of one term are merged, and the
merged ones give the divergences directly.

A term is a run of letters and of characters beyond ASCII, with A-Z in lower
case. Each language keeps the terms that stand in enough of its documents.
Shares of a source are smoothed and counted in billionths, in whole numbers.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.llm.storage import stored
from tezgah.llm.tokens import blocks

SMOOTHING = 5
# Memory that one task's stripes may take before they are handed on, as an estimate.
STRIPE_BYTES = 96 << 20
# Counts that a task compares at a time.
CELLS = 2_000_000

# Bytes of text as terms see them: letters in lower case, the rest of ASCII as spaces.
_FOLD = bytes(b if b > 0x7F or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
_STRIPES = "lang string, term string, counts array<struct<source: string, documents: bigint, n: bigint>>"
_COUNTS = pa.list_(pa.struct([("source", pa.string()), ("documents", pa.int64()), ("n", pa.int64())]))


class _Stripes:
    """Document and term counts of one task by language and source."""

    def __init__(self):
        self.groups: dict[str, dict[str, tuple[Counter, Counter]]] = {}
        self.bytes = 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        documents, counts = self.groups.setdefault(lang, {}).setdefault(source, (Counter(), Counter()))
        seen = set()
        for block in blocks(text):
            terms = block.translate(_FOLD).split()
            distinct = set(terms)
            new = distinct.difference(counts)
            self.bytes += 250 * len(new) + sum(map(len, new))
            counts.update(terms)
            seen |= distinct
        documents.update(seen)
        # The empty term stands for the group itself, which counts even without terms.
        documents[b""] += 1
        counts.setdefault(b"", 0)

    def flush(self):
        """One row for each language and term, with its counts by source."""
        for lang, sources in self.groups.items():
            names = pa.array(list(sources), pa.string())
            terms = pa.concat_arrays([pa.array(list(n), pa.binary()) for _, n in sources.values()]).dictionary_encode()
            of = np.repeat(np.arange(len(names)), [len(n) for _, n in sources.values()])
            documents = np.fromiter((d[t] for d, n in sources.values() for t in n), np.int64, len(of))
            n = np.fromiter((c for _, n in sources.values() for c in n.values()), np.int64, len(of))
            codes = terms.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            counts = pa.StructArray.from_arrays([names.take(pa.array(of[order])), pa.array(documents[order]), pa.array(n[order])],
                                                fields=list(_COUNTS.value_type))
            ends = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=len(terms.dictionary)))))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(lists), pa.string()), terms.dictionary.cast(pa.string()), lists.cast(_COUNTS)],
                                             ["lang", "term", "counts"])
        self.groups, self.bytes = {}, 0


def _fold(batches):
    stripes = _Stripes()
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
            stripes.add(lang, source, text.as_py())
            if stripes.bytes > STRIPE_BYTES:
                yield from stripes.flush()
    yield from stripes.flush()


def merged_stripes(docs: DataFrame, min_documents: int = 30) -> DataFrame:
    """`lang`, `term`, `documents` and `counts` (source, n) of each term in enough documents of its language.

    The empty term lists all sources of a language, with a count of 0. A null
    text, lang or source is read as empty.
    """
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Tasks have summed their stripes, so even the most frequent term has only one row for each of them.
    parts = plain.mapInArrow(_fold, _STRIPES).repartition("lang", "term").select("lang", "term", F.explode("counts").alias("c"))
    sums = parts.groupBy("lang", "term", "c.source").agg(F.sum("c.documents").alias("documents"), F.sum("c.n").alias("n"))
    return (sums.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .filter((F.col("term") == "") | (F.col("documents") >= min_documents)))


def share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10 ** 9 * counts / total) without leaving 64 bits, for counts up to totals of 9 * 10 ** 15."""
    whole, rest = np.divmod(counts, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def _divergences(groups: dict[str, tuple[list[str], np.ndarray, int]], top: int):
    """Parts of the divergences: sums over a task's terms for pairs, and the largest of each batch for terms."""
    out = "lang string, source string, part string, item string, value bigint"
    names = [f.split()[0] for f in out.split(", ")]

    def rows(lang, source, part, item, value):
        n = len(value)
        text = [pa.array([x] * n, pa.string()) if isinstance(x, str) else x.cast(pa.string()) for x in (lang, source, part, item)]
        return pa.RecordBatch.from_arrays([*text, pa.array(value, pa.int64())], names)

    def compare(batches):
        pairs = {}
        for whole in batches:
            for lang in pc.unique(whole["lang"]).to_pylist():
                sources, totals, terms = groups[lang]
                width, place = len(sources), pa.array(sources, pa.string())
                sums = pairs.setdefault(lang, np.zeros((width, width), np.int64))
                own = whole.filter(pc.and_(pc.equal(whole["lang"], lang), pc.not_equal(whole["term"], "")))
                step = max(1, CELLS // width)
                for batch in (own.slice(i, step) for i in range(0, own.num_rows, step)):
                    flat = batch["counts"].flatten()
                    counts = np.zeros((batch.num_rows, width), np.int64)
                    counts[pc.list_parent_indices(batch["counts"]).to_numpy(), pc.index_in(flat.field("source"), place).to_numpy()] = flat.field("n").to_numpy()
                    p = share(counts + SMOOTHING, totals + SMOOTHING * terms)
                    q = share(counts.sum(axis=1) + SMOOTHING, totals.sum() + SMOOTHING * terms)
                    for i, source in enumerate(sources):
                        sums[i] += np.abs(p - p[:, i:i + 1]).sum(axis=0)
                        gain = np.where(counts[:, i] > 0, p[:, i] - q, 0)
                        # Ties with the last one stay; the final ranking settles them.
                        least = max(1, np.partition(gain, -top)[-top]) if len(gain) > top else 1
                        best = np.flatnonzero(gain >= least)
                        yield rows(lang, source, "term", batch["term"].take(pa.array(best)), gain[best])
        for lang, sums in pairs.items():
            sources = groups[lang][0]
            for i, source in enumerate(sources):
                others = [j for j in range(len(sources)) if j != i]
                yield rows(lang, source, "pair", pa.array([sources[j] for j in others], pa.string()), sums[i, others])

    return compare, out


def divergences(docs: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank, for every source of each language.

    Part `pair` compares a source with each other one: the sum of the
    differences of their terms' shares. Part `term` has the `top` terms that a
    source uses more than its language as a whole. Values rank from the
    largest, ties by item. A language without kept terms has pairs of value 0,
    and an empty table has no rows. Repeated rows count as documents each.

    Workers hold a list of all sources with their sizes; the pairs that are
    returned number the square of it.
    """
    stripes = stored(merged_stripes(docs, min_documents), "term_stripes")
    sizes = (stripes.select("lang", (F.col("term") != "").cast("long").alias("terms"), F.explode("counts").alias("c"))
             .groupBy("lang", F.col("c.source").alias("source")).agg(F.sum("c.n").alias("n")))
    terms = stripes.filter("term != ''").groupBy("lang").agg(F.count("*").alias("terms"))
    groups = {}
    for r in sizes.join(terms, "lang", "left").orderBy("lang", "source").collect():
        names, totals, _ = groups.setdefault(r.lang, ([], [], r.terms or 0))
        names.append(r.source)
        totals.append(r.n)
    compare, schema = _divergences({k: (s, np.array(n, np.int64), v) for k, (s, n, v) in groups.items()}, top)
    parts = stripes.select("lang", "term", "counts").mapInArrow(compare, schema)
    whole = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return whole.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))
