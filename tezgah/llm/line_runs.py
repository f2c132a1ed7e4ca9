r"""Line deduplication against levelled sorted runs of line hashes.

A run tells, for the lines of some batches, how many documents hold each line
and which document keeps it. It is a catalog table, bucketed and sorted by the
line's hash. A new batch is reduced to one row per line, merge-anti-joined with
the runs, and what they do not settle becomes a run of its own. Runs of one
level are merged into one of the next level as soon as `fan_in` of them exist.

The line's key decides: the line without white space at its ends
(`[\x20\x09-\x0D]`), with A-Z in lower case. A key that is long enough and
stands in enough documents is common. All its lines go, except in one
document: of the first batch that brought the line, the one with the largest
doc_id. So of a whole corpus loaded from the largest doc_id down, the largest
doc_id keeps the line.

Runs are named `<index>_<first batch>_<last batch>`. A merged run covers those
it was made from, which is how readers tell them apart even if a job stops
between writing the one and dropping the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm.storage import ensure_shared_folder, stored
from tezgah.plans.storage import new_location

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["h1", "h2"]


@dataclass(frozen=True)
class LineIndex:
    """An index of lines by its name in the catalog, and the rules it was made for."""

    name: str
    min_chars: int = 20
    min_documents: int = 3
    fan_in: int = 3


def lines_of(text: Column) -> Column:
    """Lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What lines are compared by."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _hashes(key: str) -> list[Column]:
    """128 bits of a line's key, as two columns."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), F.col(key)).alias("h2")]


def runs(spark: SparkSession, index: LineIndex) -> list[tuple[int, int]]:
    """First and last batch of each run in use, in order."""
    names = [t.name for t in spark.catalog.listTables(pattern=f"{index.name}_*")]
    found = {tuple(map(int, n.rsplit("_", 2)[1:])) for n in names if n.rsplit("_", 2)[0] == index.name}
    return sorted(r for r in found if not any(a <= r[0] and r[1] <= b and (a, b) != r for a, b in found))


def _run(spark: SparkSession, index: LineIndex, run: tuple[int, int]) -> DataFrame:
    return spark.table(f"{index.name}_{run[0]}_{run[1]}")


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows in one partition for each bucket."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *HASH)


def _write(rows: DataFrame, index: LineIndex, run: tuple[int, int]) -> None:
    """Write dealt rows as a run, which appears in the catalog only once it is complete."""
    ensure_shared_folder(rows.sparkSession)
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"{index.name}_{run[0]}_{run[1]}"
    (rows.write.format("parquet").option("path", new_location(rows.sparkSession, name))
     .bucketBy(n, *HASH).sortBy(*HASH).saveAsTable(name))


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row per line over several runs in order; the earliest run that has a line tells who keeps it."""
    merged = parts[0]
    for later in parts[1:]:
        more = later.select(*HASH, F.col("documents").alias("more"), F.col("keep_id").alias("later_id"))
        merged = merged.hint("merge").join(more, HASH, "full_outer").select(
            *HASH, (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("documents"),
            F.when(F.col("documents").isNull(), F.col("later_id")).otherwise(F.col("keep_id")).alias("keep_id"))
    return merged


def add_batch(docs: DataFrame, index: LineIndex, batch: int | None = None) -> int:
    """Count the lines of a batch of documents and return the batch's number.

    Batches are numbered from 0 without gaps. A batch that is there already is
    not counted again, so a job that failed can be repeated. Each row counts
    as a document.
    """
    spark = docs.sparkSession
    known = runs(spark, index)
    upcoming = known[-1][1] + 1 if known else 0
    batch = upcoming if batch is None else batch
    if batch > upcoming:
        raise ValueError(f"batch {batch} comes before batch {upcoming}")
    if batch < upcoming:
        return batch
    keys = F.filter(F.transform(lines_of(F.col("text")), line_key), lambda k: F.length(k) >= index.min_chars)
    rows = (docs.select("doc_id", F.explode(F.array_distinct(keys)).alias("key")).select("doc_id", *_hashes("key"))
            .groupBy(*HASH).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keep_id")))
    for run in known:
        # A line that a run knows from enough documents is settled: nothing later changes who keeps it.
        settled = _run(spark, index, run).filter(F.col("documents") >= index.min_documents)
        rows = rows.hint("merge").join(settled, HASH, "left_anti")
    _write(_dealt(rows), index, (batch, batch))
    compact(spark, index)
    return batch


def compact(spark: SparkSession, index: LineIndex) -> None:
    """Merge the newest runs while `fan_in` of them cover equally many batches."""
    known = runs(spark, index)
    while len(known) >= index.fan_in and len({b - a for a, b in known[-index.fan_in:]}) == 1:
        old = known[-index.fan_in:]
        _write(_dealt(_merged([_run(spark, index, r) for r in old])), index, (old[0][0], old[-1][1]))
        for a, b in old:
            # Only the catalog's entry goes; the files stay for readers that still use them.
            spark.sql(f"DROP TABLE {index.name}_{a}_{b}")
        known = runs(spark, index)


def common_lines(spark: SparkSession, index: LineIndex) -> DataFrame:
    """Hashes of the lines that stand in enough documents, and the document that keeps each."""
    rows = _merged([_run(spark, index, r) for r in runs(spark, index)])
    return rows.filter(F.col("documents") >= index.min_documents).select(*HASH, "keep_id")


def drop_common_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """The documents with `text` freed of common lines, and `n_lines` and `n_dropped`, lines before and dropped.

    All other columns stay; own columns of those two names are replaced. Documents
    that share a doc_id (null included) keep the same lines. An index without batches drops nothing.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept if c != "text"]).alias("row"),
                       F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"), lines_of(F.col("text")).alias("lines"))
    if runs(spark, index):
        common = stored(common_lines(spark, index), "common_lines")
        lines = (docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
                 .withColumn("key", line_key(F.col("line"))).filter(F.length("key") >= index.min_chars).select("id", "content", "at", *_hashes("key")))
        dropped = stored(lines.join(common, HASH).filter(~F.col("id").eqNullSafe(F.col("keep_id")))
                         .groupBy("id", "content").agg(F.array_sort(F.collect_set("at")).alias("dropped")), "dropped_lines")
    else:
        dropped = spark.createDataFrame([], "id long, content long, dropped array<int>")
    d = dropped.select(F.col("id").alias("d_id"), F.col("content").alias("d_content"), "dropped")
    both = (rows.join(d, F.col("id").eqNullSafe(F.col("d_id")) & (F.col("content") == F.col("d_content")), "left")
            .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
    # What stays lies between two dropped lines, so the cost is one copy however many are dropped.
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform("dropped", lambda p: p + 1)).alias("start"),
                        F.concat(F.col("dropped"), F.array(F.size("lines"))).alias("end"))
    text = F.array_join(F.flatten(F.transform(gaps, lambda g: F.slice("lines", g["start"] + 1, g["end"] - g["start"]))), "\n")
    return both.select(*[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in kept],
                       F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))


def load_corpus(docs: DataFrame, index: LineIndex, batches: int = 4) -> None:
    """Index a whole corpus from the largest doc_id down, in a few batches that can each be repeated."""
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else []
    bounds = sorted(bounds or [], reverse=True)
    doc_id = F.col("doc_id")
    for i, low in enumerate([*bounds, None]):
        part = F.lit(True) if low is None else doc_id > low
        if i > 0:
            part = (part & (doc_id <= bounds[i - 1])) if low is not None else (doc_id.isNull() | (doc_id <= bounds[i - 1]))
        add_batch(docs.filter(part), index, i)
