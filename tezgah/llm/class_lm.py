"""A class-based bigram language model over words, after Brown et al.

Every training word belongs to a class. A word costs the transition from the
class before it and its emission from its own class. The end of a text is a
token with a class of its own, and so is any word that training never saw.
A text begins as if after an end.

Exchange clustering of the most frequent words gives the first classes. Sweeps
over the whole corpus then count the classes beside each word, and move every
word to the class that explains them best.

Workers hold only the head of the vocabulary, whose size is bounded; counts and
classes of all other words reach the texts that use them by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.llm.storage import discard, stored

END = b""  # no word is empty
CLASSES = 40
SEED_WORDS = 2000  # the most frequent ones, which the first classes are made from
HEAD_WORDS = 200_000  # the most frequent ones, whose counts and classes every worker holds
SWEEPS = 8  # over the seed words, at most
CORPUS_SWEEPS = 2  # over all words
_BLOCK = 1_000_000  # tokens that a task numbers before it hands them on; a block has fewer than 2 ** _AT_BITS
_AT_BITS = 20


def words_of(text: bytes | None) -> list[bytes]:
    """Words between white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def _blocks(batches):
    """Texts as runs of word numbers with an end after each text. A run starts with the token before it."""
    numbers, ids = {END: 0}, [0]
    for batch in batches:
        for text in batch.column(0).cast(pa.large_binary()).to_pylist():
            words = [*words_of(text), END]
            for part in (words[i:i + _BLOCK] for i in range(0, len(words), _BLOCK)):
                ids.extend([numbers.setdefault(w, len(numbers)) for w in part])
                if len(ids) > _BLOCK:
                    yield _block(numbers, ids)
                    numbers, ids = {part[-1]: 0}, [0]
    if len(ids) > 1:
        yield _block(numbers, ids)


def _pack(ids: np.ndarray, size: int) -> bytes:
    """Numbers below `size` as all their lowest bytes, then all their second ones, and so on, which compresses well."""
    return ids.view(np.uint8).reshape(-1, 4)[:, :(size.bit_length() + 7) // 8].T.tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape((size.bit_length() + 7) // 8, -1)
    return sum(p.astype(np.int64) << 8 * i for i, p in enumerate(planes))


def _block(numbers: dict[bytes, int], ids: list[int]) -> pa.RecordBatch:
    ids = np.array(ids, "<u4")
    return pa.RecordBatch.from_arrays([pa.array([_pack(ids, len(numbers))], pa.binary()), pa.array([list(numbers)], pa.list_(pa.binary())),
                                       pa.array([np.bincount(ids[1:], minlength=len(numbers))], pa.list_(pa.int64()))], ["ids", "words", "n"])


def _numbered(batch: pa.RecordBatch, first: dict[bytes, int] | None, size: int):
    """Word numbers of each block and the class of each number: by `first`, else by the column `classes`."""
    for i, ids in enumerate(batch["ids"].to_pylist()):
        if first is not None:
            of = np.array([first.get(w, size - 2) for w in batch["words"][i].as_py()], np.int64)
        else:
            at, classes = np.divmod(batch["classes"][i].values.to_numpy(), size)
            of = np.empty(len(at), np.int64)
            of[at] = classes
        yield _unpack(ids, len(of)), of


def _pair_counts(blocks: DataFrame, size: int, first: dict[bytes, int] | None = None) -> np.ndarray:
    """How often each class follows each other one."""

    def count(batches):
        for batch in batches:
            for ids, of in _numbered(batch, first, size):
                pairs, n = np.unique(of[ids[:-1]] * size + of[ids[1:]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    rows = blocks.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    rows = stored(rows, "class_pairs").toArrow()
    pairs = np.zeros((size, size))
    pairs.flat[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs


def _neighbours(first: dict[bytes, int] | None, size: int):
    """For each word of a block, the classes after it and (from `size` on) before it, packed with their counts."""
    width = 2 * size

    def count(batches):
        for batch in batches:
            for i, (ids, of) in enumerate(_numbered(batch, first, size)):
                stream = of[ids]
                keys, n = np.unique(np.concatenate((ids[:-1] * width + stream[1:], ids[1:] * width + size + stream[:-1])), return_counts=True)
                place = (batch["block"][i].as_py() << _AT_BITS) + np.arange(len(of))
                near = pa.ListArray.from_arrays(pa.array(np.searchsorted(keys, np.arange(len(of) + 1) * width), pa.int32()), pa.array(n * width + keys % width).cast(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["words"][i].values, pa.array(place), near], ["word", "place", "near"])

    return count


def _best_classes(between: np.ndarray):
    """The class that makes each word and its neighbours most likely, given how classes follow each other."""
    size = len(between)
    smooth = between + 0.5
    follows = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    mass = np.log(smooth.sum(axis=0))

    def choose(batches):
        for batch in (b.slice(i, 10_000) for b in batches for i in range(0, b.num_rows, 10_000)):
            n, code = np.divmod(batch["near"].flatten().to_numpy(), 2 * size)
            row = pc.list_parent_indices(batch["near"]).to_numpy()
            near = np.bincount(row * 2 * size + code, n, batch.num_rows * 2 * size).reshape(-1, 2 * size)
            count = near[:, size:].sum(axis=1)
            gain = near[:, :size] @ follows.T + near[:, size:] @ follows - count[:, None] * mass
            best = gain[:, :-2].argmax(axis=1)
            best[pc.equal(batch["word"], pa.scalar(END, batch["word"].type)).to_numpy(zero_copy_only=False)] = size - 1
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(count.astype(np.int64)), pa.array(best, pa.int64()), batch["places"]],
                                             ["word", "n", "class", "places"])

    return choose


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes for all but the last two rows of a square matrix of neighbour counts.

    Each word in turn moves to the class that makes the corpus most likely,
    until a sweep moves none. The last two rows, the open class and the end,
    keep classes of their own: `classes` and `classes` + 1.
    """
    size, total = len(pairs), classes + 2
    of = np.arange(size) % classes
    of[-2:] = classes, classes + 1
    member = np.eye(total)[of]
    between = member.T @ pairs @ member
    weight = (pairs.sum(axis=1) + pairs.sum(axis=0)) / 2
    mass = member.T @ weight
    for _ in range(sweeps):
        moved = 0
        for w in range(size - 2):
            own, here = pairs[w, w], of[w]
            out = np.bincount(of, pairs[w], total)
            into = np.bincount(of, pairs[:, w], total)
            out[here] -= own
            into[here] -= own
            between[here] -= out
            between[:, here] -= into
            between[here, here] -= own
            mass[here] -= weight[w]
            kept = _f(between)
            right, left = _f(between + out) - kept, _f(between + into[:, None]) - kept
            both = _f(between.diagonal() + out + into + own) - kept.diagonal()
            gain = (right.sum(axis=1) - right.diagonal() + left.sum(axis=0) - left.diagonal() + both
                    - 2 * (_f(mass + weight[w]) - _f(mass)))
            best = int(gain[:classes].argmax())
            moved += best != here
            of[w] = best
            between[best] += out
            between[:, best] += into
            between[best, best] += own
            mass[best] += weight[w]
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    counts: DataFrame  # every training word, how often it occurs and its class
    train_tokens: int
    train_words: int  # distinct ones
    head: dict[bytes, int]  # frequent words and their positions in the arrays below
    log_count: np.ndarray  # log10(count + 1)
    emission: np.ndarray  # log10 probability of the word in its class; the last, a word outside the head, has 0 and no class
    word_class: np.ndarray
    class_size: np.ndarray  # log10 of the tokens in each class
    transition: np.ndarray  # log10 probability of the column's class after the row's


def train(docs: DataFrame, classes: int = CLASSES, clustered: int = SEED_WORDS, head: int = HEAD_WORDS) -> ClassModel:
    """Learn from the whole `text` of all documents; a null text is empty.

    The first classes are made from the `clustered` most frequent words.
    """
    blocks = stored(docs.select("text").mapInArrow(_blocks, "ids binary, words array<binary>, n array<bigint>")
                    .withColumn("row", F.monotonically_increasing_id())
                    # The partition's number and the row's within it, closer together to leave room for a position.
                    .select("ids", "words", "n", (F.shiftright("row", 33) * 2 ** 20 + F.col("row") % 2 ** 33).alias("block")), "word_blocks")
    top = stored(blocks.select(F.explode(F.arrays_zip("words", "n")).alias("w")).groupBy(F.col("w.words").alias("word")).agg(F.sum("w.n").alias("n"))
                 .filter(F.col("word") != bytearray(END)).orderBy(F.desc("n"), "word").limit(clustered), "seed_words").orderBy(F.desc("n"), "word").toArrow()["word"].to_pylist()
    pairs = _pair_counts(blocks.select("ids", "words"), len(top) + 2, {w: i for i, w in enumerate(top)} | {END: len(top) + 1})
    of = exchange(pairs, classes)
    size = classes + 2
    member = np.eye(size)[of]
    between = member.T @ pairs @ member

    first = dict(zip([*top, END], [*of[:-2].tolist(), size - 1], strict=True))
    known = blocks.select("block", "ids", "words")
    for sweep in range(1, CORPUS_SWEEPS + 1):
        near = known.mapInArrow(_neighbours(first, size), "word binary, place bigint, near array<int>")
        # Nothing is saved by gathering lists before the exchange.
        grouped = near.repartition("word").groupBy("word").agg(F.flatten(F.collect_list("near")).alias("near"), F.collect_list("place").alias("places"))
        counts = stored(grouped.mapInArrow(_best_classes(between), "word binary, n bigint, class bigint, places array<bigint>"), "word_classes")
        by_block = (counts.select("class", F.explode("places").alias("place")).groupBy(F.shiftright("place", _AT_BITS).alias("block"))
                    .agg(F.collect_list(F.col("place") % 2 ** _AT_BITS * size + F.col("class")).alias("classes")))
        # The blocks with their classes take the place of those before, so the next sweep needs neither them nor this join.
        needed = ["block", "ids"] if sweep == CORPUS_SWEEPS else ["block", "ids", "words"]
        before, known, first = known, stored(known.select(*needed).join(by_block, "block"), "classed_blocks"), None
        discard(before)
        if sweep < CORPUS_SWEEPS:
            discard(counts)
        between = _pair_counts(known.select("ids", "classes"), size)

    discard(known)
    # Where each word stands takes most of the table, and scoring has no use for it.
    placed, counts = counts, stored(counts.select("word", "n", "class"), "model_words")
    discard(placed)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.filter(F.col("word") != bytearray(END)).orderBy(F.desc("n"), "word").limit(head).toArrow()
    n, word_class = np.array([*frequent["n"].to_pylist(), 0], np.float64), np.array([*frequent["class"].to_pylist(), -1], np.int64)
    class_size = np.log10(np.maximum(between.sum(axis=0), 1))
    emission = np.log10(np.maximum(n, 1)) - class_size[word_class]
    emission[-1] = 0
    # Half a count after each class is left for words that training never saw.
    between += 0.5
    return ClassModel(counts, tokens, distinct, {w: i for i, w in enumerate(frequent["word"].to_pylist())}, np.log10(n + 1), emission, word_class,
                      class_size, np.log10(between / between.sum(axis=1, keepdims=True)))


_PARTS = "row_no bigint, doc_id bigint, word binary, at bigint, before bigint, after bigint, n_tokens bigint, n_known bigint, base double, score double"
_LOT = 500  # texts whose parts a task gathers before it hands them on


def _scorer(model: ClassModel, n_end: int):
    head, log_count, emission, word_class, transition = (
        model.head, model.log_count, model.emission, model.word_class, model.transition)
    outside, end = len(head), len(transition) - 1
    fields = [x.split() for x in _PARTS.split(", ")]
    names, types = [f for f, _ in fields], [{"bigint": pa.int64(), "binary": pa.binary(), "double": pa.float64()}[t] for _, t in fields]

    def score_text(row, doc_id, text):
        """One row for the text, and one for each word outside the head with the classes beside it."""
        words = words_of(text)
        at = np.fromiter((head.get(w, outside) for w in words), np.int64, len(words))
        path = np.concatenate(([end], word_class[at], [end]))
        unknown = np.flatnonzero(at == outside)
        steps = transition[path[:-1], path[1:]][(path[:-1] >= 0) & (path[1:] >= 0)]
        yield (row, doc_id, None, None, None, None, len(words) + 1, len(words) - len(unknown) + (n_end > 0),
               log_count[at].sum() + np.log10(n_end + 1), emission[at].sum() + steps.sum())
        for i, before, after in zip(unknown.tolist(), path[unknown].tolist(), path[unknown + 2].tolist(), strict=True):
            yield row, None, words[i], i, before, after, 0, 0, 0.0, 0.0

    def score(batches):
        for batch in (b.slice(i, _LOT) for b in batches for i in range(0, b.num_rows, _LOT)):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            rows = [r for x in zip(batch["row_no"].to_pylist(), batch["doc_id"].to_pylist(), texts, strict=True) for r in score_text(*x)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return score


def _rare_scorer(model: ClassModel):
    """Scores the words outside the head of each text, whose classes have been joined."""
    transition, class_size = model.transition, model.class_size
    unseen = len(transition) - 2

    def score(batches):
        for batch in batches:
            rare = batch["rare"].flatten()
            row = pc.list_parent_indices(batch["rare"]).to_numpy()
            at, before, after, n, of = (rare.field(f).to_numpy(zero_copy_only=False) for f in ("at", "before", "after", "n", "class"))
            order = np.lexsort((at, row))
            row, before, after, n, of = (x[order] for x in (row, before, after, n, of))
            of = np.where(n > 0, of, unseen)
            # Beside another word outside the head, the step is counted once, from the first of the two.
            after = np.where(after < 0, np.append(of[1:], 0), after)
            gain = transition[of, after] + np.where(before < 0, 0, transition[before, of]) + np.where(n > 0, np.log10(np.maximum(n, 1)) - class_size[of], 0)
            sums = [np.bincount(row, x, batch.num_rows) for x in (n > 0, np.log10(n + 1), gain)]
            yield pa.RecordBatch.from_arrays([batch["row_no"], pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])], ["row_no", "n_known", "base", "score"])

    return score


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score, for each row of `docs`.

    `score` is the model's log10 probability of the text with its end, and
    `base_score` that of single words with one added to every count. n_known
    counts tokens that training has seen. Repeated rows are scored each.
    """
    n_end = model.counts.filter(F.col("word") == bytearray(END)).select("n").first()
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), "text")
    parts = stored(numbered.mapInArrow(_scorer(model, n_end[0] if n_end else 0), _PARTS), "scored_parts")
    # Words outside the head are rare, so no key of this join is hot.
    rare = (parts.filter(F.col("word").isNotNull()).join(model.counts, "word", "left")
            .groupBy("row_no").agg(F.collect_list(F.struct("at", "before", "after", F.coalesce("n", F.lit(0)).alias("n"),
                                                           F.coalesce("class", F.lit(0)).alias("class"))).alias("rare"))
            .mapInArrow(_rare_scorer(model), "row_no bigint, n_known bigint, base double, score double"))
    fields = ["n_tokens", "n_known", "base", "score"]
    sums = (parts.filter(F.col("word").isNull()).select("row_no", "doc_id", *fields)
            .unionByName(rare, allowMissingColumns=True)
            .groupBy("row_no").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in fields]))
    unit = float(np.log10(model.train_tokens + model.train_words + 1))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * unit).alias("base_score"), "score")


def perplexity(score: str | Column, n_tokens: str | Column) -> Column:
    """Perplexity per token from a log10 probability."""
    score, n_tokens = (F.col(c) if isinstance(c, str) else c for c in (score, n_tokens))
    return F.pow(F.lit(10.0), -score / n_tokens)
