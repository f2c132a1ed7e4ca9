"""Exact similarity join of documents on their word n-grams.

A document is the set of its distinct five-word shingles. Two sets of sizes n
and m with a Jaccard similarity of at least t share t / (1 + t) * (n + m)
shingles, so they share one among the first n - t * n + 1 of each, in any
order of shingles that all documents keep to. Here rare shingles come first.

Sets that share such a shingle form a tile, in which only sets of equal or
neighbouring size bands meet. A pair has to pass three tests: the place of
the shared shingle must leave room for enough common ones; hashed bitmaps of
both sets bound the overlap from above by a bit count; and last, the sorted
shingle arrays are intersected.

To keep groups of thousands of near copies linear, a tile first compares its
members with one of them: the one with the fewest rarer shingles, which is the
least edited copy and so the closest to most others. Ties are drawn anew for
each tile, so that members of a group meet many others. Only sets that are then still in different components are
compared with each other. No link between components is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.llm.components import connected_components
from tezgah.llm.storage import stored

WORDS = 5
PERCENT = 80
# Shingles are counted in 2 ** 18 classes of their hash, which tell frequent ones from rare ones.
SKETCH_BITS = 18
# Shared shingles that a set brings along to tell repeated pairs.
FIRST_SHARED = 8
# Positions of the bitmap that tells which documents a join may need; 4 MB of it reach each task at most.
FILTER_SIZE = 1 << 22

# Texts are hashed in blocks of so many bytes, which bounds the memory that a very long text takes.
BLOCK = 1 << 14

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK - 1, _BASE, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK - 1, pow(_BASE, -1, 1 << 64), np.uint64)])
_BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
_IN_WORD = np.array([not bytes([b]).isspace() for b in range(256)])


def _block_hashes(data: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the words in less than a block, from differences of running sums."""
    padded = np.zeros(len(data) + 2, bool)
    padded[1:-1] = in_word
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _POWERS[:len(data)], out=sums[1:])
    return (sums[edges[1::2]] - sums[edges[::2]]) * _INVERSES[edges[::2]]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, with A-Z taken as a-z."""
    data = np.frombuffer(text, np.uint8)
    found, at = [], 0
    while at < len(data):
        in_word = _IN_WORD[data[at:at + BLOCK]]
        end = len(in_word)
        if end == BLOCK:
            spaces = np.flatnonzero(~in_word)
            if not len(spaces):
                # A word of a block or more is hashed as a whole.
                word = text[at:].split(None, 1)[0]
                found.append(np.array([xxhash.xxh3_64_intdigest(word.lower())], np.uint64))
                at += len(word)
                continue
            end = int(spaces[-1]) + 1
        found.append(_block_hashes(data[at:at + end], in_word[:end]))
        at += end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of a shorter text, one for all its words."""
    h = word_hashes(text or b"")
    if not len(h):
        return h
    width = min(words, len(h))
    n = len(h) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(31))) * _MIX[i % len(_MIX)] + h[i:i + n]
    out = (out ^ (out >> np.uint64(32))) * _MIX[0]
    out ^= out >> np.uint64(29)
    out.sort()
    new = np.ones(n, bool)
    np.not_equal(out[1:], out[:-1], out=new[1:])
    return out[new]


def _classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _count_classes(words: int):
    def count(batches):
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                np.add.at(total, _classes(shingles(text.as_py(), words)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["class", "n"])

    return count


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit for each shingle by its hash, in a power of two of bits that is no less than their number."""
    bits = np.zeros(max(8, 1 << (len(hashes) - 1).bit_length()), np.uint8)
    bits[(hashes & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def overlap_bound(a: bytes, b: bytes, n: int, m: int) -> int:
    """Most shingles that sets of sizes n and m can share, given their bitmaps."""
    x, y = (np.frombuffer(v, np.uint8) for v in (a, b))
    # The longer bitmap is folded to the length of the shorter.
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(v.reshape(-1, size)) for v in (x, y))
    return min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))


def _profiler(frequency: np.ndarray, words: int, percent: int):
    """n, set_id, bitmap and the shingles that may decide a link, the rarest first."""

    def profile(batch: pa.Array) -> pa.Array:
        n, ids, maps, firsts = [], [], [], []
        for text in batch.cast(pa.large_binary()).to_pylist():
            s = shingles(text, words)
            n.append(len(s))
            if not len(s):
                ids.append(None), maps.append(None), firsts.append(None)
                continue
            ids.append(xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63))
            maps.append(bitmap(s))
            order = np.argsort(frequency[_classes(s)], kind="stable")
            firsts.append(s[order[:len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(maps, pa.binary()),
                                           pa.array(firsts, pa.list_(pa.int64()))], ["n", "set_id", "bitmap", "firsts"])

    return F.arrow_udf(profile, "n bigint, set_id bigint, bitmap binary, firsts array<bigint>")


def _enough(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether so many common shingles make a similarity of `percent` or more."""
    return common * (100 + percent) >= (n + m) * percent


def _possible(ids: DataFrame):
    """A test for ids that may be among `ids`, from a bitmap of fixed size; it never misses one."""
    wanted = np.zeros(FILTER_SIZE, bool)
    wanted[ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SIZE)).alias("at")).distinct().toArrow()["at"].to_numpy()] = True

    @F.arrow_udf("boolean")
    def possible(at: pa.Array) -> pa.Array:
        return pa.array(wanted[at.to_numpy()])

    return possible(F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SIZE)))


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that are similar enough."""

    @F.arrow_udf("bigint")
    def bound(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        return pa.array([overlap_bound(*x) for x in zip(a.to_pylist(), b.to_pylist(), n.to_pylist(), m.to_pylist(), strict=True)], pa.int64())

    @F.arrow_udf("binary")
    def hashes(batch: pa.Array) -> pa.Array:
        return pa.array([shingles(t, words).tobytes() for t in batch.cast(pa.large_binary()).to_pylist()], pa.binary())

    @F.arrow_udf("bigint")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                         for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.int64())

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select([F.col(c).alias(name if c == "set_id" else f"{name}_{c}") for c in table.columns])

    small = sets.select("set_id", "n", "bitmap", "doc_id")
    close = stored(pairs.join(side(small, "a"), "a").join(side(small, "b"), "b")
                   .filter(_enough(bound("a_bitmap", "b_bitmap", "a_n", "b_n"), F.col("a_n"), F.col("b_n"), percent))
                   .select("a", "b", "a_n", "b_n", "a_doc_id", "b_doc_id"), "close_pairs")
    wanted = close.select(F.col("a").alias("set_id"), F.col("a_doc_id").alias("doc_id")).union(close.select("b", "b_doc_id")).distinct()
    texts = texts.filter(_possible(wanted))
    # Repeated rows of one id may differ in text, so the set has to be the one that the pair means.
    arrays = stored(texts.join(wanted, "doc_id").select("set_id", hashes("text").alias("shingles"))
                    .dropDuplicates(["set_id"]), "shingle_arrays")
    return (close.join(side(arrays, "a"), "a").join(side(arrays, "b"), "b")
            .filter(_enough(common("a_shingles", "b_shingles"), F.col("a_n"), F.col("b_n"), percent)).select("a", "b"))


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of `docs` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links between
    documents with a similarity of `percent` or more. A document without words
    has no shingles and is linked with nothing. Ids should be distinct; a row
    with a null id or text gets its sizes, but a null id never names a component.
    """
    texts = docs.select("doc_id", "text")
    counts = texts.select("text").mapInArrow(_count_classes(words), "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << SKETCH_BITS, np.int64)
    frequency[counts["class"].to_numpy()] = counts["n"].to_numpy()

    profiles = stored(texts.select("doc_id", _profiler(frequency, words, percent)("text").alias("p")).select("doc_id", "p.*"), "profiles")
    full = profiles.filter("n > 0")
    sets = full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap"))
    firsts = full.groupBy("set_id").agg(F.first("n").alias("n"), F.first("firsts").alias("firsts"))
    band = F.floor(F.log("n") / math.log(100 / percent))
    rows = firsts.select("set_id", "n", band.alias("band"), F.posexplode("firsts").alias("place", "shingle"))
    centre = F.expr("min(struct(place, xxhash64(set_id, shingle) AS draw, set_id, n, band)) OVER (PARTITION BY shingle)")
    tiles = stored(rows.withColumn("centre", centre)
                   .withColumn("shared", F.expr("max(set_id) OVER (PARTITION BY shingle) != min(set_id) OVER (PARTITION BY shingle)"))
                   .filter("shared").drop("shared"), "tiles")

    def may_link(a: str, b: str) -> Column:
        rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
        return (F.abs(F.col(f"{a}.band") - F.col(f"{b}.band")) <= 1) & _enough(rest, F.col(f"{a}.n"), F.col(f"{b}.n"), percent)

    own = F.struct("set_id", "n", "band", "place")
    to_centre = (tiles.select("centre", own.alias("own")).filter("own.set_id != centre.set_id").filter(may_link("own", "centre"))
                 .select(F.least("centre.set_id", "own.set_id").alias("a"), F.greatest("centre.set_id", "own.set_id").alias("b")).distinct())
    links = stored(_linked(to_centre, sets, texts, words, percent), "links_to_centres")
    known = connected_components(links)

    # What is not with its tile's centre by now meets all others of the tile that it is not with.
    def labelled(table: DataFrame, column: str, name: str) -> DataFrame:
        labels = known.select(F.col("node").alias("_node"), F.col("component").alias("_label"))
        return (table.join(labels, F.col(column) == F.col("_node"), "left")
                .withColumn(name, F.coalesce("_label", F.col(column))).drop("_node", "_label"))

    members = stored(labelled(labelled(tiles, "set_id", "component"), "centre.set_id", "main")
                     .select("shingle", own.alias("own"), "component", "main"), "labelled_tiles")
    # Each set brings the first shingles it shares, so that a pair mostly shows in the first of its common tiles only.
    members = (members.withColumn("settled", F.expr("min(component) OVER (PARTITION BY shingle) = max(component) OVER (PARTITION BY shingle)"))
               .filter("NOT settled").withColumn("shared", F.expr(
                   "slice(collect_list(shingle) OVER (PARTITION BY own.set_id ORDER BY own.place "
                   f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 1, {FIRST_SHARED})")))
    members = stored(members.drop("settled"), "unsettled_tiles")
    apart = members.filter("component != main").select("shingle", F.col("own").alias("other"), F.col("component").alias("other_component"),
                                                        F.col("shared").alias("other_shared"))
    first_common = F.coalesce(F.get(F.array_intersect("shared", "other_shared"), F.lit(0)), F.col("shingle"))
    across = (apart.join(members, "shingle").filter("component != other_component").filter(first_common == F.col("shingle")).filter(may_link("own", "other"))
              .select(F.least("own.set_id", "other.set_id").alias("a"), F.greatest("own.set_id", "other.set_id").alias("b")).distinct()
              .join(to_centre, ["a", "b"], "left_anti"))
    links = links.union(_linked(across, sets, texts, words, percent))

    components = labelled_sets(connected_components(links), sets)
    return (profiles.select("doc_id", "n", "set_id").join(components, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def labelled_sets(components: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set with the smallest doc_id of its component."""
    found = sets.select("set_id", "doc_id").join(components, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component").select("set_id", "component_id")


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, with all its columns."""
    dropped = near_copies(docs, words, percent).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
