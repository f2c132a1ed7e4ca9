"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of four characters, kept as sorted arrays of packed
n-gram keys. A text gets the language whose model needs the fewest bits per
character; it is rejected when even that model needs more bits than texts of
the language do, by a bound calibrated on labelled texts the models never saw.

Models learn from a bounded sample of labelled documents for each language.
Every text is scored whole.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.llm import tokens

ORDER = 4
BITS = 16  # of a character in a packed key
SPACE = 32
UNKNOWN = "und"
# Labelled documents to learn from, for each language.
SAMPLE_PER_LANGUAGE = 1000
# Characters that are scored at a time; a longer text is scored in blocks of this size.
BLOCK_CHARS = 1 << 20
# Characters of several texts that are scored together.
LOT_CHARS = 1 << 18
# Labelled documents below which a language learns from those kept aside for calibration too.
FEW = 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter or mark, and a space for all else."""
    table = np.full(0x110000, SPACE, np.uint16)
    for cp in range(0x110000):
        if unicodedata.category(c := chr(cp))[0] in "LM":
            low = ord(c.lower()[0])
            table[cp] = low if low < 0xFFFF else 0xFFFF
    return table


def _keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams ending at each character of the texts, and how many each text has.

    White space, digits and signs between letters count as one space. Each
    text begins as if after a space.
    """
    codes = _letters()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    before = np.concatenate(([SPACE], codes[:-1])).astype(np.uint16)
    before[(ends[:-1])[ends[:-1] < len(codes)]] = SPACE
    keep = (codes != SPACE) | (before != SPACE)
    codes, owner = codes[keep], owner[keep]
    at = np.arange(len(codes)) + (ORDER - 1) * (owner + 1)
    padded = np.full(len(codes) + (ORDER - 1) * (len(texts) + 1), SPACE, np.uint64)
    padded[at] = codes
    keys = np.zeros(len(codes), np.uint64)
    for back in reversed(range(ORDER)):
        keys = (keys << np.uint64(BITS)) | padded[at - back]
    return keys, np.bincount(owner, minlength=len(texts))


def _blocks(text: str) -> list[str]:
    return [text[i:i + BLOCK_CHARS] for i in range(0, len(text), BLOCK_CHARS)]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """One language's model, from the counts of its character 4-grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = []
        self.letters = len(np.unique(keys & np.uint64(0xFFFF))) + 1
        for n in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, first, types = np.unique(keys >> np.uint64(BITS), return_index=True, return_counts=True)
            self.levels.append((keys, counts, contexts, np.add.reduceat(counts, first), types, discount))
            # A shorter n-gram counts once for each character seen before it.
            keys, counts = np.unique(keys & np.uint64((1 << BITS * (n - 1)) - 1), return_counts=True)

    def probability(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        """Probability of each key's last character after the ones before it."""
        if level == ORDER:
            return np.full(len(keys), 1 / self.letters)
        own, counts, contexts, totals, types, discount = self.levels[level]
        lower = self.probability(keys & np.uint64((1 << BITS * (ORDER - level - 1)) - 1), level + 1)
        at, found = _find(own, keys)
        ctx, known = _find(contexts, keys >> np.uint64(BITS))
        seen = np.where(found, np.maximum(counts[at] - discount, 0), 0)
        return np.where(known, (seen + discount * types[ctx] * lower) / totals[ctx], lower)


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray  # every n-gram that any language has
    bits: np.ndarray  # its cost in each language
    bounds: np.ndarray  # most bits a character for a text to be accepted, by language

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        languages = sorted(counts)
        models = [KneserNey(*counts[x]) for x in languages]
        keys = np.unique(np.concatenate([counts[x][0] for x in languages]))
        out = cls(languages, models, keys, np.empty(0), np.full(len(models), np.inf))
        out.bits = out._cost(keys)
        return out

    def _cost(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probability(keys)) for m in self.models], axis=1).astype(np.float32)

    def _sums(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        keys, sizes = _keys(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        if len(keys):
            at, found = _find(self.keys, keys)
            cost = self.bits[at]
            if not found.all():
                new, back = np.unique(keys[~found], return_inverse=True)
                cost[~found] = self._cost(new)[back]
            full = np.flatnonzero(sizes)
            sums[full] = np.add.reduceat(cost, (np.cumsum(sizes) - sizes)[full], axis=0, dtype=np.float64)
        return sums, sizes

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits a character of each text in each language, and the characters that count."""
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        parts = [(i, b) for i, t in enumerate(texts) for b in _blocks(t)]
        while parts:
            n = int(np.searchsorted(np.cumsum([len(b) for _, b in parts]), LOT_CHARS)) + 1
            lot, parts = parts[:n], parts[n:]
            s, k = self._sums([b for _, b in lot])
            np.add.at(sums, [i for i, _ in lot], s)
            np.add.at(sizes, [i for i, _ in lot], k)
        return sums / np.maximum(sizes, 1)[:, None], sizes

    def calibrate(self, bits: np.ndarray, sizes: np.ndarray, languages: list[str]) -> None:
        """Set each bound halfway between the language's own unseen texts and those of other languages.

        Texts of 200 characters and more tell most; shorter ones count where a language has no others.
        """
        long = sizes >= 200
        for i, language in enumerate(self.languages):
            own = np.array([x == language for x in languages], bool) & (sizes > 0)
            other = bits[~own & long, i]
            own = own & long if (own & long).any() else own
            if own.any():
                worst = bits[own, i].max()
                self.bounds[i] = (worst + max(np.median(other), worst + 1)) / 2 if len(other) else worst + 1

    def identify(self, texts: list[str | None]) -> pa.StructArray:
        bits, sizes = self.entropies([t or "" for t in texts])
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(texts)), best]
        has_letter = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        # Odds after at most 20 characters, so that a score says how clear the case is and not how long the text.
        score = 1 / np.exp2(-(bits - least[:, None]) * np.minimum(sizes, 20)[:, None]).sum(axis=1)
        # A short text strays further from the mean.
        accepted = has_letter & (least <= self.bounds[best] + 8 / np.sqrt(np.maximum(sizes, 1)))
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.where(has_letter, score, 0.0)), pa.array(accepted)],
            ["lang_pred", "score", "accepted"])


def _count(batches):
    """n-gram counts of a task's texts, by language."""
    for batch in batches:
        texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
        for lang in sorted(set(langs)):
            for block in (b for t, x in zip(texts, langs, strict=True) if x == lang for b in _blocks(t)):
                keys, counts = np.unique(_keys([block])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                                  pa.array(counts.astype(np.int64))], ["lang", "key", "n"])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels | None:
    """Learn from `text` and `lang` of about `per_language` documents for each language.

    The sample depends on the text alone. A tenth of it is kept aside to
    calibrate rejection. Rows without text or language are not used; without
    any others there is nothing to learn, and the result is None.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000 / shares[F.col("lang")]
    few = F.col("lang").isin([k for k, n in sizes.items() if n < FEW])
    counts = (labelled.filter((draw < 0.9) | few).mapInArrow(_count, "lang string, key bigint, n bigint")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    by_language = {}
    for lang, rows in counts.groupby("lang"):
        keys = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        by_language[lang] = keys[order], rows["n"].to_numpy()[order]
    models = LanguageModels.fit(by_language)

    @F.arrow_udf("bits array<double>, size bigint")
    def measure(batch: pa.Array) -> pa.Array:
        bits, sizes = models.entropies(batch.to_pylist())
        return pa.StructArray.from_arrays([pa.array(list(bits), pa.list_(pa.float64())), pa.array(sizes, pa.int64())], ["bits", "size"])

    aside = labelled.filter((draw >= 0.9) & (draw < 1)).select("lang", measure("text").alias("m")).collect()
    models.calibrate(np.array([r.m.bits for r in aside], float).reshape(-1, len(models.languages)),
                     np.array([r.m["size"] for r in aside], np.int64), [r.lang for r in aside])
    return models


def with_language(docs: DataFrame, models: LanguageModels | None, column: str = "language") -> DataFrame:
    """Add a struct column: lang_pred, score (0 to 1) and accepted.

    lang_pred is the nearest learned language even when the text is rejected,
    and `und` only for a null text or one without a letter, or if nothing was
    learned. Repeated rows get the same answer, and an empty table gives no rows.
    """
    if models is None:
        return docs.withColumn(column, F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")))

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def identify(batch: pa.Array) -> pa.Array:
        # A worker that has encoded texts before still holds their words.
        tokens.encoder.cache_clear()
        return models.identify(batch.to_pylist())

    return docs.withColumn(column, identify("text"))
