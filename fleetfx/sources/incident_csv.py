"""Headerless incident CSV files: reading, splitting, typing and quarantine.

A file holds one incident per line with the eight incident fields in order.
Lines are prepared and checked as follows:

* a byte-order mark at the start of a file and a carriage return at the end
  of a line are removed;
* blank lines and header lines are skipped;
* fields are comma-separated; a field wrapped in double quotes may hold
  commas, and a doubled quote inside it stands for one quote;
* a line is valid when it has exactly eight fields, field 1 is an integer
  that fits a bigint, field 6 is empty or an integer and field 7 is empty or
  a real ``yyyy-MM-dd`` date;
* an empty field, quoted or not, is null; other text is kept exactly.

Invalid lines go to a quarantine table with the first failing check.  All of
it is column expressions over a table of lines, so a folder of any size is
read in parallel with an explicit schema and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetfx.schemas import INCIDENT_COLUMNS, INCIDENTS
from fleetfx.session import fresh_dir

HEADER = ",".join(INCIDENT_COLUMNS)

# One CSV field after its separating comma (the line is matched with a comma
# put in front, so no match is empty): a quoted field ending at a comma or
# the end of the line, or any run of characters without a comma.  The loops
# are possessive and unrolled, so a field thousands of characters long is
# matched without deep backtracking.
FIELD_PATTERN = r'\G,("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'

# Reasons a line is quarantined, in the order they are checked.
REASONS = ["field_count", "bad_id", "bad_year", "bad_date"]

_INT = r"^[+-]?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_incident_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of the CSV files below ``folder``: file_name, line_no, line.

    ``file_name`` is the file's path relative to ``folder``.  Large files are
    read by several tasks, so a file of any size keeps exact line numbers.
    """
    root = folder.rstrip("/")
    return number_lines(text_lines(spark.read, root), root)


def text_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Unnumbered lines of the files below ``folder``, each with its file and the start of its part of it.

    A byte-order mark at the start of a file is not part of its first line.
    """
    lines = reader.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n").load(folder)
    return lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
    )


def _file_names(spark: SparkSession, path: Column, root: str) -> Column:
    """Paths of scanned files relative to ``root``, written as they are on disk."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    full = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()
    # Scanned paths are percent-encoded, but a plus sign in them is a plus sign.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    plain = lambda c: F.regexp_replace(c, r"^file:(//)?", "")
    prefix = plain(F.lit(full if full.endswith("/") else full + "/"))
    return F.when(F.startswith(plain(decoded), prefix), F.substring(plain(decoded), F.length(prefix) + 1, 1 << 30)).otherwise(decoded)


def number_lines(lines: DataFrame, root: str, line_id: Column | None = None) -> DataFrame:
    """Number the lines of :func:`text_lines` from 1 within each file.

    A line's number is its place in its part of the file plus the number of
    lines in the parts before.  A first pass writes the counts of all parts to
    the checkpoint folder; the lines themselves are not shuffled where that
    table is small enough to be broadcast.  Lines that were stored since they
    were read need a ``line_id`` that increases by one from line to line of a part.
    """
    spark = lines.sparkSession
    # Ids increase by one from line to line of a part, because one task reads it.
    placed = lines.withColumn("_id", F.monotonically_increasing_id() if line_id is None else line_id)
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("path", "start").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n"))
    counts = counts.select("path", "start", "first", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counted = fresh_dir(spark, "file-parts")
    counts.write.parquet(counted)
    place = F.col("_id") - F.col("first")
    # A part that was cut or dealt to tasks otherwise in the first pass has lines outside its range of ids.
    differently = F.raise_error(F.lit("files were cut differently while their lines were counted")).cast("long")
    line_no = F.when(place.between(0, F.col("n") - 1), F.col("before") + place + 1).otherwise(differently)
    return placed.join(spark.read.schema(counts.schema).parquet(counted), ["path", "start"], "left").select(
        _file_names(spark, F.col("path"), root).alias("file_name"), line_no.cast("int").alias("line_no"), "line"
    )


def _prepared(lines: DataFrame) -> DataFrame:
    """Lines with the byte-order mark and trailing CR removed and skipped lines flagged."""
    text = F.col("line")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    text = F.regexp_replace(text, "\r$", "")
    skipped = F.coalesce(text.rlike(r"^\s*$"), F.lit(True)) | (text == F.lit(HEADER))
    return lines.withColumn("_text", text).withColumn("_skip", skipped)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    quoted = (
        F.startswith(field, F.lit('"'))
        & F.endswith(field, F.lit('"'))
        & (F.length(field) >= 2)
        & field.rlike(r'^"[^"]*+(?:""[^"]*+)*+"$')
    )
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != F.lit(""), value)


def _split(prepared: DataFrame) -> DataFrame:
    """Split into fields; lines without a double quote take a plain comma split."""
    text = F.col("_text")
    tokenized = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), _unquote
    )
    plain = F.transform(F.split(text, ",", -1), lambda f: F.when(f != F.lit(""), f))
    fields = F.when(F.contains(text, F.lit('"')), tokenized).otherwise(plain)
    # Guarding the split with the (always non-negative) partition id makes
    # it non-deterministic, so the optimizer computes it once here instead of
    # inlining the whole tokenizer into every filter on the checks.
    once = F.when(F.spark_partition_id() >= 0, fields)
    return prepared.withColumn("_fields", once)


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_fields"), F.lit(i))


def _first_failure() -> Column:
    """The first failing check of a split line, or null when the line is valid."""
    n = F.size("_fields")
    fid, year, date = _field(1), _field(6), _field(7)
    bad_id = ~F.coalesce(fid.rlike(_INT) & fid.try_cast("bigint").isNotNull(), F.lit(False))
    bad_year = year.isNotNull() & ~F.coalesce(
        year.rlike(_INT) & year.try_cast("int").isNotNull(), F.lit(False)
    )
    bad_date = date.isNotNull() & ~F.coalesce(
        date.rlike(_ISO_DATE) & F.try_to_date(date, "yyyy-MM-dd").isNotNull(), F.lit(False)
    )
    return (
        F.when(n != 8, F.lit("field_count"))
        .when(bad_id, F.lit("bad_id"))
        .when(bad_year, F.lit("bad_year"))
        .when(bad_date, F.lit("bad_date"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-skipped lines with their split fields and ``reason`` (null when valid)."""
    prepared = _prepared(lines).where(~F.col("_skip"))
    return _split(prepared).withColumn("reason", _first_failure())


def _typed(classified: DataFrame) -> DataFrame:
    cols = []
    for i, f in enumerate(INCIDENTS.fields, start=1):
        value = _field(i)
        # Valid lines were checked field by field; the lenient forms keep the
        # typing safe however the optimizer orders the check and the cast.
        if f.name == "incident_date":
            value = F.try_to_date(value, "yyyy-MM-dd")
        else:
            value = value.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return classified.select("file_name", "line_no", *cols)


def parse_incident_lines(lines: DataFrame) -> DataFrame:
    """Typed incidents of every valid line, with file_name and line_no."""
    classified = classify_lines(lines)
    return _typed(classified.where(F.col("reason").isNull()))


def incident_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: file_name, line_no, the original line and the first failing check."""
    classified = classify_lines(lines)
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def split_valid_and_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed valid incidents and the quarantine, from one classification."""
    return split_valid_and_rejects_from(classify_lines(lines))


def split_valid_and_rejects_from(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs of already classified lines; callers that write both can cache them."""
    valid = _typed(classified.where(F.col("reason").isNull()))
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return valid, rejects


def read_incident_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed incidents from a folder of headerless CSV files."""
    return parse_incident_lines(read_incident_lines(spark, folder))


def name_incident_columns(df: DataFrame) -> DataFrame:
    """Name a positional eight-column frame with the incident column names.

    Any other column count is an error: positions would no longer mean the
    same fields.
    """
    if len(df.columns) != len(INCIDENT_COLUMNS):
        raise ValueError(
            f"expected {len(INCIDENT_COLUMNS)} positional columns, found {len(df.columns)}"
        )
    return df.toDF(*INCIDENT_COLUMNS)


def read_incident_csv_positional(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """The fields of every line as text, named by position.

    Positions mean nothing in a line that doesn't have exactly eight fields.
    Such a line fails the job that reads the result; with ``rejects_dir``, a new
    folder, all such lines are written there instead (file_name, line_no, line,
    reason) before this returns.  Blank lines and header lines are skipped.
    """
    fields = _split(_prepared(read_incident_lines(spark, folder)).where(~F.col("_skip")))
    whole = F.size("_fields") == len(INCIDENT_COLUMNS)
    if rejects_dir is None:
        place = F.concat(F.lit("line "), F.col("line_no"), F.lit(" of "), F.col("file_name"))
        what = F.concat(place, F.lit(" has "), F.size("_fields"), F.lit(f" fields instead of {len(INCIDENT_COLUMNS)}"))
        fields = fields.where(F.when(whole, True).otherwise(F.raise_error(what).cast("boolean")))
    else:
        fields.where(~whole).select("file_name", "line_no", "line", F.lit("field_count").alias("reason")).write.parquet(rejects_dir)
        fields = fields.where(whole)
    return name_incident_columns(fields.select(*[_field(i + 1).alias(f"_c{i}") for i in range(len(INCIDENT_COLUMNS))]))
