"""Client list files on storage: comma, pipe or tab text and workbooks.

Spark's CSV reader renames blank and repeated headers by itself, so the header record is read
apart (one record, on the driver) and the data is read with a positional all-text schema; the
header names are then sanitized, recognised and numbered with the same rules as the header
table.  No type is inferred: identifiers keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reachlist.operators import headers as hd
from reachlist.sources import workbooks
from reachlist.sources.csv_lists import split_record, split_text
from reachlist.sources.text_lists import PIPE, TAB, count_char, split_fields


def sniff_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path, pipes, tabs, delimiter`` per text file, counting over the whole file."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), "value")
    counts = lines.groupBy("path").agg(F.sum(count_char(F.col("value"), PIPE)).cast("bigint").alias("pipes"),
                                       F.sum(count_char(F.col("value"), TAB)).cast("bigint").alias("tabs"))
    return counts.withColumn("delimiter", F.when(F.col("pipes") > F.col("tabs"), "|")
                             .when(F.col("tabs") > F.col("pipes"), "tab").otherwise("unknown"))


def header_names(spark: SparkSession, raw: list[str], rules=hd.LIST_RULES) -> list[str]:
    """Recognised, numbered column names for one file's raw header."""
    table = spark.createDataFrame([(0, i, h) for i, h in enumerate(raw)],
                                  "file_id long, position int, header string")
    named = hd.canonical_headers(table, rules) if rules else hd.dedupe_headers(table)
    return [r.name for r in named.orderBy("position").collect()]


def read_delimited(spark: SparkSession, path: str, sep: str = ",", recognise: bool = True,
                   quarantine: bool = False) -> DataFrame:
    """A delimited list file as text columns named by its cleaned header.

    Records with another number of fields than the header are left out; with ``quarantine`` they
    are what is returned, as ``record`` text.
    """
    if not spark.read.text(path).where(count_char(F.col("value"), '"') % 2 == 1).isEmpty():
        return _read_whole(spark, path, sep, recognise, quarantine)
    # No quoted field goes on over a line break, so the file may be read in many pieces.
    reader = spark.read.option("sep", sep).option("quote", '"').option("escape", '"')
    first = reader.option("header", False).csv(path).first()
    if first is None:
        raise ValueError(f"{path}: empty file")
    names = header_names(spark, [h or "" for h in first], hd.LIST_RULES if recognise else None)
    fields = [f"_c{i}" for i in range(len(names))]
    schema = StructType([StructField(f, StringType()) for f in [*fields, "_record"]])
    df = (reader.schema(schema).option("header", True).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_record").option("columnPruning", False).csv(path))
    if quarantine:
        # Spark refuses to read the record column alone, so the filter looks at another one too.
        wrong = F.col("_record").isNotNull() & (F.coalesce(F.length(fields[0]), F.lit(0)) >= 0)
        return df.where(wrong).select(F.col("_record").alias("record"))
    return df.where(F.col("_record").isNull()).select(*fields).toDF(*names)


def _read_whole(spark: SparkSession, path: str, sep: str, recognise: bool, quarantine: bool) -> DataFrame:
    """A file whose quoted fields may hold line breaks: each file is one text, cut into records."""
    texts = spark.read.text(path, wholetext=True).select(F.regexp_replace("value", "\\A\ufeff", "").alias("text"))
    records = texts.select(F.posexplode(split_text(F.col("text"), sep)).alias("at", "record")).withColumn(
        "fields", split_record(F.col("record"), sep))
    names = header_names(spark, records.where("at = 0").first()["fields"], hd.LIST_RULES if recognise else None)
    fits = F.size("fields") == len(names)
    if quarantine:
        return records.where((F.col("at") > 0) & ~fits).select("record")
    return records.where((F.col("at") > 0) & fits).select(
        *(F.nullif(F.col("fields")[i], F.lit("")).alias(f"_c{i}") for i in range(len(names)))).toDF(*names)


def read_csv_list(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, ",")


def read_pipe_list(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, "|")


def read_tab_list(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, "\t")


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a list by its extension: ``.csv`` comma, ``.txt`` pipe or tab by count, ``.xlsx``.

    A text file with as many pipes as tabs has no clear delimiter and is refused, as is any
    other extension.
    """
    lower = path.lower()
    if lower.endswith(".csv"):
        return read_csv_list(spark, path)
    if lower.endswith(".txt"):
        sniffed = sniff_files(spark, path).first()
        if sniffed is None or sniffed["delimiter"] == "unknown":
            raise ValueError(f"{path}: no clear delimiter (pipes and tabs are equal)")
        return read_delimited(spark, path, "|" if sniffed["delimiter"] == "|" else "\t")
    if lower.endswith(".xlsx"):
        cells = workbooks.workbook_cells(spark, path).where("sheet = 0 and col >= 0")
        header = {r["col"]: r["value"] for r in cells.where("row = 0").select("col", "value").collect()}
        positions = list(range(max(header, default=-1) + 1))
        names = header_names(spark, [header.get(i) or "" for i in positions], hd.LIST_RULES)
        rows = cells.where("row > 0").groupBy(F.col("row").alias("line_no")).agg(
            *(F.max(F.when(F.col("col") == i, F.col("value"))).alias(f"_c{i}") for i in positions))
        return rows.toDF("line_no", *names)
    raise ValueError(f"{path}: unsupported file type")


def latest_file(spark: SparkSession, folder: str) -> str | None:
    """Path of the most recently modified file in ``folder`` (ties: greatest path)."""
    listing = spark.read.format("binaryFile").load(folder).select("path", "modificationTime")
    row = listing.agg(F.max(F.struct("modificationTime", "path")).alias("m")).first()
    return row["m"]["path"] if row and row["m"] else None


def list_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path, position, header`` of the first line of every text list file at ``paths``.

    The first line of a file is the one from its first block that was read first.  ``.csv`` files are
    comma-separated; for others the delimiter is decided over the whole file, as for reading.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"),
        "value")
    first = lines.groupBy("path").agg(F.min_by("value", "at").alias("line"))
    delim = sniff_files(spark, paths).select("path", "delimiter")
    commas = F.lower("path").endswith(".csv")
    fields = F.when(commas, split_record(F.regexp_replace("line", "^\ufeff|\r$", ""))).otherwise(split_fields(F.col("line"), F.col("delimiter")))
    parsed = first.join(delim, "path").where(commas | (F.col("delimiter") != "unknown")).select(
        "path", F.posexplode(fields).alias("position", "header"))
    return parsed.select("path", F.col("position").cast("int"), "header")
