r"""Information-theoretic sanitisation of personal data.

Personal entities (mail and IP addresses, card and phone numbers) are found
by their form. A word can give an entity away even after the entity itself is
gone. How strongly it does is estimated from the whole corpus: the pointwise
mutual information of word and entity, as a share of the information that the
entity carries. It is 1 for a word that never occurs without the entity, and 0
for an unrelated one. Words above a threshold are masked in the documents that
hold the entity. Everything is built from DataFrame functions.

A word counts as occurring with an entity wherever both stand in one document.
Only entities that several documents hold, and words rare enough to reach the
threshold, are paired.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.llm.storage import stored

TERM = "term"
MASKS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", TERM: "<TERM>"}

# Possessive repeats and the look-behind only save time on long runs; what is matched stays the same.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_WORD = r"[\p{L}\p{N}]++"
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"

_SPANS = "array<struct<start:int,end:int>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_ip(text: Column) -> Column:
    def small(part: Column) -> Column:
        value = F.regexp_replace(part, "^0+", "")
        return (F.length(value) <= 3) & (F.concat(F.lit("0"), F.substring(value, 1, 3)).cast("int") <= 255)

    return F.forall(F.split(text, r"\."), small)


# Kind, pattern, a cheap test that a text may have one, and what a match has to fulfil.
_ENTITIES: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("email", _EMAIL, "@", lambda m: F.lit(True)),
    ("ip", _IP, r"[0-9]\.[0-9]", _is_ip),
    ("card", _CARD, r"[0-9](?:[\x20-]?[0-9]){12}", lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m))),
    ("phone", _PHONE, r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)


def match_spans(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Start and end, in characters, of the leftmost non-overlapping matches that are valid."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        found = F.when(part["hit"].isNotNull() & valid(part["hit"]), F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.aggregate(parts, start, step, lambda state: state["found"])


def entity_spans(text: Column) -> Column:
    """A struct with the spans of each kind of entity; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(*[F.when(text.rlike(hint), match_spans(text, pattern, valid)).otherwise(F.array().cast(_SPANS)).alias(kind)
                      for kind, pattern, hint, valid in _ENTITIES])


def _has_entity(spans: str) -> Column:
    sizes = [F.size(f"{spans}.{kind}") for kind, *_ in _ENTITIES]
    return sum(sizes[1:], sizes[0]) > 0


def _disclosing_terms(found: DataFrame, docs: DataFrame, threshold: float, min_documents: int) -> DataFrame:
    """row_no and the words of that document that give away one of its entities."""
    spans = F.concat(*[F.col(f"spans.{kind}") for kind, *_ in _ENTITIES])
    held = stored(found.select("row_no", "text", F.explode(spans).alias("span")).select(
        "row_no", F.xxhash64(F.substr("text", F.col("span.start") + 1, F.col("span.end") - F.col("span.start"))).alias("entity")).distinct(), "entities")
    n_docs = docs.count()
    with_entity = held.groupBy("entity").agg(F.count("*").alias("n_entity")).filter(F.col("n_entity").between(min_documents, n_docs - 1))
    repeated = stored(held.join(with_entity, "entity"), "repeated_entities")

    def distinct_words(texts: DataFrame, *columns: str) -> DataFrame:
        return texts.select(*columns, F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN_WORDS))).alias("term")).filter("term != ''")

    with_term = distinct_words(docs).groupBy("term").agg(F.count("*").alias("n_term")).filter(F.col("n_term") >= min_documents)
    words = distinct_words(found.join(repeated.select("row_no").distinct(), "row_no", "left_semi"), "row_no").join(with_term, "term")
    needed = threshold * F.log(n_docs / F.col("n_entity"))
    # Even if it stood with the entity every time, a more frequent word could not share enough. The margin is for rounding.
    pairs = stored(repeated.join(words, "row_no").filter(F.log(n_docs / F.col("n_term")) >= needed - 1e-9), "entity_terms")
    shared = F.log(F.col("both") * n_docs / (F.col("n_entity") * F.col("n_term")))
    telling = (pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("both"))
               .filter((F.col("both") >= min_documents) & (shared >= needed)).select("entity", "term"))
    return pairs.join(telling, ["entity", "term"]).groupBy("row_no").agg(F.collect_set("term").alias("terms"))


def _found(docs: DataFrame, threshold: float, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Documents without entities as they are, and those with one together with all their spans."""
    marked = docs.select(F.struct("*").alias("doc"), F.col("text"), entity_spans(F.col("text")).alias("spans"))
    found = stored(marked.filter(_has_entity("spans")).withColumn("row_no", F.monotonically_increasing_id()), "with_entities")
    terms = _disclosing_terms(found, docs, threshold, min_documents)
    told = found.join(terms, "row_no", "left")
    word_spans = F.when(F.col("terms").isNotNull(), match_spans(F.col("text"), _WORD, lambda w: F.array_contains("terms", F.lower(w))))
    entities = F.concat(*[F.col(f"spans.{kind}") for kind, *_ in _ENTITIES])
    apart = F.filter(F.coalesce(word_spans, F.array().cast(_SPANS)), lambda w: ~F.exists(
        entities, lambda e: (e["start"] < w["end"]) & (w["start"] < e["end"])))
    return marked.filter(~_has_entity("spans")), told.select("doc", "text", F.col("spans").withField(TERM, apart).alias("spans"))


def _listed(kinds: list[str]) -> Column:
    """kind:start:end of all spans, by kind and start, joined by commas."""
    def of_kind(kind: str) -> Column:
        return F.transform(f"spans.{kind}", lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(of_kind, kinds)), ",")


def find_personal_data(docs: DataFrame, threshold: float = 0.9, min_documents: int = 3) -> DataFrame:
    """doc_id, a count for each kind of entity, base_sha256 and spans, for each row of `docs`.

    `spans` lists entities and disclosing words as kind:start:end; base_sha256
    is the digest of that list for the entities alone. A word is disclosing
    when it stands in at least `min_documents` documents with the same entity
    and shares `threshold` of its information.
    A null text has no spans.
    """
    clean, told = _found(docs.select("doc_id", "text"), threshold, min_documents)
    kinds = [kind for kind, *_ in _ENTITIES]
    both = told.select("doc.doc_id", "spans").unionByName(clean.select(
        "doc.doc_id", F.col("spans").withField(TERM, F.array().cast(_SPANS)).alias("spans")))
    return both.select("doc_id", *[F.size(f"spans.{k}").cast("long").alias(f"n_{k}") for k in kinds],
                       F.sha2(_listed(kinds), 256).alias("base_sha256"), _listed([*kinds, TERM]).alias("spans"))


def mask_personal_data(docs: DataFrame, threshold: float = 0.9, min_documents: int = 3) -> DataFrame:
    """`docs` with entities and disclosing words in `text` replaced by a mask that names their kind.

    All rows and columns stay. Where spans overlap, the first names the mask and all are covered.
    """
    clean, told = _found(docs, threshold, min_documents)

    def with_mask(kind: str) -> Column:
        return F.transform(f"spans.{kind}", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(MASKS[kind]).alias("mask")))

    spans = F.array_sort(F.concat(*map(with_mask, MASKS)))

    def step(state: Column, s: Column) -> Column:
        ahead = s["start"] >= state["at"]
        gap = F.substr("text", state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(ahead, F.concat(state["out"], gap, s["mask"])).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda state: F.concat(state["out"], F.substr("text", state["at"] + 1)))
    return clean.select("doc.*").unionByName(told.select(F.col("doc").withField("text", masked).alias("doc")).select("doc.*"))
