"""Readers of landed feed files, batch or streaming, in the shape of landed rows.

Each reader returns the same columns as the landed-row tables: the feed's
fields as landed, the file's path relative to the landing root, and when
the file landed. Landing times come from a manifest of the landing folder
(path, modified_at) when one is given, else from the file system's
modification time. Files are tracked by path, so landed files must be
immutable: a file rewritten in place is not read again by a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.settings import ERP_FIELDS, FEED_PREFIXES, POS_FIELDS
from tezgah.sources.landing import landing_manifest

POS_TEXT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in POS_FIELDS]
    + [T.StructField("_malformed", T.StringType())])

ERP_EXTRACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("store_id", T.StringType()), T.StructField("store_city", T.StringType()),
    T.StructField("supplier_id", T.StringType()), T.StructField("supplier_name", T.StringType()),
    T.StructField("supplier_city", T.StringType()), T.StructField("product_sku", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("quantity_ordered", T.LongType()),
    T.StructField("quantity_received", T.LongType()), T.StructField("unit_cost", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()), T.StructField("order_status", T.StringType()),
    T.StructField("expected_delivery", T.DateType()), T.StructField("actual_delivery", T.DateType()),
    T.StructField("warehouse_id", T.StringType()), T.StructField("lead_time_days", T.LongType()),
    T.StructField("is_late", T.BooleanType()),
])
assert tuple(f.name for f in ERP_EXTRACT_SCHEMA.fields) == ERP_FIELDS


# The CSV reader's null marker: a text no field holds, so empty fields stay empty text.
_NEVER_NULL = "\u0000"


# What stands between two events of a JSON text sequence.
SEQUENCE_SEPARATOR = "\n\u001e"


# A stream forgets, and no longer takes, files that are older than this against the newest one.
_NEVER_TOO_OLD = "36500d"


def _reader(spark: SparkSession, streaming: bool):
    return spark.readStream.option("maxFileAge", _NEVER_TOO_OLD) if streaming else spark.read


def relative_path(root: str, path: Column) -> Column:
    """A file's path relative to the landing root ('pos/pos_S001_....csv')."""
    root = root.rstrip("/")
    stem = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    return F.regexp_extract(path, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + _escape(stem.lstrip("/")) + r"/(.*)$", 1)


def _escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in s)


def with_landing(df: DataFrame, root: str, manifest: DataFrame | None, path_col: str,
                 feed: str) -> DataFrame:
    """Add the relative path and landing time of each row's file.

    Only files directly in the feed folder whose names carry the feed
    prefix are kept, whatever the listing returned. With a manifest the landing time is its modified_at for that path (a
    join on the path, one row per file); otherwise it is the file's
    modification time.
    """
    df = df.withColumn(path_col, relative_path(root, F.col("_metadata.file_path")))
    folder, stem = FEED_PREFIXES[feed].split("/", 1)
    df = df.where(F.col(path_col).rlike(f"^{folder}/{stem}[^/]*$"))
    if manifest is None:
        return df.withColumn("landed_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    m = manifest.select(F.col("path").alias(path_col), F.col("modified_at").cast("timestamp_ntz").alias("landed_at"))
    return df.join(m, path_col, "left")


def read_pos_csv(spark: SparkSession, root: str, manifest: DataFrame | None = None,
                 streaming: bool = False, max_files_per_trigger: int | None = None,
                 multi_line: bool = False) -> DataFrame:
    """POS lines of the CSV files under `root`/pos whose names start with 'pos'.

    All 19 fields are read as text (one header line per file, optional
    double quotes, quotes escaped by doubling). An empty field, quoted or
    not, is the empty text, which the bronze load then treats as a null
    token. A line whose width is not 19 fields has its last field set to
    NULL, so the bronze load rejects it as a short line. With `multi_line`
    quoted fields may hold line breaks; a file is then read by one task.
    """
    folder, stem = FEED_PREFIXES["pos"].split("/", 1)
    r = (_reader(spark, streaming).schema(POS_TEXT_SCHEMA)
         .option("header", True).option("multiLine", multi_line).option("quote", '"').option("escape", '"')
         .option("nullValue", _NEVER_NULL)
         .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_malformed")
         .option("pathGlobFilter", f"{stem}*"))
    if streaming and max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = r.csv(f"{root.rstrip('/')}/{folder}")
    whole = F.col("_malformed").isNull()
    fields = [F.when(whole, F.coalesce(F.col(f), F.lit(""))).otherwise(F.col(f)).alias(f)
              for f in POS_FIELDS[:-1]]
    cut = F.when(whole, F.coalesce(F.col(POS_FIELDS[-1]), F.lit("")))
    lines = lines.select(*fields, cut.alias(POS_FIELDS[-1]), "_metadata")
    return with_landing(lines, root, manifest, "file_name", "pos").select(*POS_FIELDS, "file_name", "landed_at")


def read_erp_parquet(spark: SparkSession, root: str, manifest: DataFrame | None = None,
                     streaming: bool = False) -> DataFrame:
    """Supplier-order rows of the Parquet extracts under `root`/erp named 'erp*', bound by field name."""
    folder, stem = FEED_PREFIXES["erp"].split("/", 1)
    orders = (_reader(spark, streaming).schema(ERP_EXTRACT_SCHEMA).option("pathGlobFilter", f"{stem}*")
              .parquet(f"{root.rstrip('/')}/{folder}"))
    orders = orders.select(*ERP_FIELDS, "_metadata")
    return with_landing(orders, root, manifest, "source_file", "erp").select(*ERP_FIELDS, "source_file", "landed_at")


def read_iot_json(spark: SparkSession, root: str, manifest: DataFrame | None = None,
                  streaming: bool = False, layout: str = "lines") -> DataFrame:
    """Sensor events of the JSON files under `root`/Iot named 'iot*', one row per event text.

    layout='lines': one event per line, text kept exactly as landed.
    layout='sequence': a JSON text sequence, each event after the first begun
    by a record separator (U+001E); events may hold line breaks, and their
    text is kept exactly.
    layout='array': each file is one JSON array (or a lone object) of
    events; elements are re-serialised, so their text is normalised.
    """
    folder, stem = FEED_PREFIXES["iot"].split("/", 1)
    path = f"{root.rstrip('/')}/{folder}"
    r = _reader(spark, streaming).option("pathGlobFilter", f"{stem}*")
    if layout in ("lines", "sequence"):
        if layout == "sequence":
            r = r.option("lineSep", SEQUENCE_SEPARATOR)
        events = (r.text(path).where(F.trim(F.col("value")) != F.lit(""))
                  .select(F.col("value").alias("event_json"), "_metadata"))
    elif layout == "array":
        whole = r.text(path, wholetext=True)
        elements = F.coalesce(F.from_json(F.col("value"), "array<string>"), F.array(F.col("value")))
        events = whole.select(F.explode(elements).alias("event_json"), "_metadata")
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return with_landing(events, root, manifest, "source_file", "iot").select("event_json", "source_file", "landed_at")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """`feed`, `path`, `size_bytes` and `modified_at` of all feed files under `root`; no content is read."""
    found = None
    for folder, stem in (p.split("/", 1) for p in FEED_PREFIXES.values()):
        files = (spark.read.format("binaryFile").option("pathGlobFilter", f"{stem}*").load(f"{root.rstrip('/')}/{folder}")
                 .select(relative_path(root, F.col("path")).alias("path"), F.col("length").alias("size_bytes"),
                         F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))
        found = files if found is None else found.unionByName(files)
    return landing_manifest(found).select("feed", "path", "size_bytes", "modified_at")
