"""Parsing delivered CSV extracts into typed bronze rows.

A delivery is a set of comma-separated files, one per source table, named
``<system>/<table>_<delivery>.csv`` or just ``<system>/<table>.csv``, in any
letter case.  Files arrive either as real files
(``read_files``) or as a table of their lines (``file_name``, ``line_no``,
``line``), which is how the warehouse receives them from its landing zone.

Parsing rules, shared by both paths:

* one final carriage return is dropped; line 1 is the header; empty lines
  are skipped;
* fields are split on every comma; quote marks are ordinary characters;
* an empty field is NULL; any other field is kept verbatim, spaces included;
* a line is *bad* when its field count differs from the table's columns
  (``field_count``), an integer field is not an optional minus and digits
  within range or a date field is not a real ``yyyy-mm-dd`` date
  (``bad_value``), or a string is wider than its declared width
  (``too_long``).

Everything is one projection of built-in expressions: no Python runs per
line, and no line ever leaves its partition until a table is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import BRONZE, width_of

GOOD, BAD, HEADER, BLANK = "good", "bad", "header", "blank"
FIELD_COUNT, BAD_VALUE, TOO_LONG = "field_count", "bad_value", "too_long"

# "\z" is the very end: "$" would also match before a stray line break.
_INT_PATTERN = r"^-?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def target_table(file_name: str | Column) -> Column:
    """Bronze table named by a delivered file: ``crm/cust_info_000101.csv`` and ``crm/CUST_INFO.csv`` are ``crm_cust_info``.

    NULL for a file that names no known table.
    """
    c = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)

    def named(pattern: str) -> Column:
        return F.concat_ws("_", F.regexp_extract(c, pattern, 1), F.regexp_extract(c, pattern, 2))

    whole, delivery = named(r"^(crm|erp)/([^/.]+)(?:\.[^/]*)?$"), named(r"^(crm|erp)/(.+)_[^_/]*$")
    return F.when(whole.isin(*BRONZE), whole).when(delivery.isin(*BRONZE), delivery)


def line_text(line: str | Column) -> Column:
    """The line without one final carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _field(i: int) -> Column:
    return F.nullif(F.get(F.col("__fields"), i), F.lit(""))


def integer_field(i: int, kind: str) -> Column:
    """Field ``i`` of a judged line as ``int`` or ``bigint``; NULL if it is missing, empty or no such integer."""
    x = _field(i)
    return F.when(x.rlike(_INT_PATTERN), x.try_cast(kind))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return "L"
    if isinstance(dtype, T.IntegerType):
        return "I"
    if isinstance(dtype, T.DateType):
        return "D"
    return "S"


def _per_table(values: dict[str, Column]) -> Column:
    out = None
    for table, value in values.items():
        out = (F.when(F.col("target_table") == table, value) if out is None
               else out.when(F.col("target_table") == table, value))
    return out


def _field_ok(x: Column, kind: Column) -> Column:
    """A non-empty field fits its column kind: L/I integers in range, D real dates."""
    integer = x.rlike(_INT_PATTERN)
    return (F.when(kind == "L", integer & x.try_cast("bigint").isNotNull())
            .when(kind == "I", integer & x.try_cast("int").isNotNull())
            .when(kind == "D", x.rlike(_DATE_PATTERN)
                  & F.try_to_date(x, "yyyy-MM-dd").isNotNull())
            .otherwise(F.lit(True)))


def classify(lines: DataFrame, target: str | None = None) -> DataFrame:
    """Judge every delivered line.

    Input columns ``file_name``, ``line_no``, ``line``; output adds ``text``
    (the line without its final carriage return), ``target_table``,
    ``status`` (good, bad, header or blank), ``reason`` for bad lines, and
    ``__fields`` (the split fields) for typing good lines later.  The target
    table comes from each file's name unless ``target`` names it.

    Each table's column kinds and widths are small array literals, and the
    fields are checked against them with ``zip_with``/``forall``, so one
    compact expression judges lines of every table.
    """
    table = F.lit(target) if target else target_table("file_name")
    kinds = _per_table({t: F.array(*[F.lit(_kind(f.dataType)) for f in s.fields])
                        for t, s in BRONZE.items()})
    widths = _per_table({t: F.array(*[F.lit(width_of(f.name) if _kind(f.dataType) == "S" else 0)
                                      for f in s.fields]) for t, s in BRONZE.items()})
    rows = (lines
            .withColumn("text", line_text("line"))
            .withColumn("target_table", table)
            .withColumn("__fields", F.split(F.col("text"), ",", -1))
            .withColumn("__kinds", kinds)
            .withColumn("__widths", widths))
    counts_ok = F.size("__fields") == F.size("__kinds")
    values_ok = F.forall(F.zip_with("__fields", "__kinds", lambda x, k: (x == "") | _field_ok(x, k)),
                         lambda ok: ok)
    widths_ok = F.forall(F.zip_with("__fields", "__widths",
                                    lambda x, w: (w == 0) | (F.char_length(x) <= w)),
                         lambda ok: ok)
    reason = (F.when(~counts_ok, F.lit(FIELD_COUNT))
              .when(~values_ok, F.lit(BAD_VALUE))
              .when(~widths_ok, F.lit(TOO_LONG)))
    is_header = F.coalesce(F.col("line_no") == 1, F.lit(False))
    is_blank = F.col("text") == ""
    judged = rows.withColumn(
        "reason", F.when(~is_header & ~is_blank & F.col("target_table").isNotNull(), reason))
    return (judged
            .withColumn("status", F.when(is_header, F.lit(HEADER))
                        .when(is_blank, F.lit(BLANK))
                        .when(F.col("reason").isNull(), F.lit(GOOD))
                        .otherwise(F.lit(BAD)))
            .drop("__kinds", "__widths"))


def typed_rows(classified: DataFrame, table: str, keep_source: bool = False) -> DataFrame:
    """The good lines of one table's files, typed as the bronze table declares."""
    schema = BRONZE[table]
    good = classified.where((F.col("target_table") == table) & (F.col("status") == GOOD))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = _field(i)
        if isinstance(f.dataType, T.DateType):
            value = F.try_to_date(raw, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.StringType):
            value = raw
        else:
            value = raw.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    source = [F.col("file_name"), F.col("line_no").cast("bigint").alias("line_no")] \
        if keep_source else []
    return good.select(*source, *cols)


def quarantine(classified: DataFrame) -> DataFrame:
    """Every bad line: file_name, line_no, its text, target_table and the reason."""
    return classified.where(F.col("status") == BAD).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"),
        F.col("text").alias("line"), "target_table", "reason")


def file_report(classified: DataFrame) -> DataFrame:
    """Per delivered file: data lines (non-blank after the header), rows loaded and rejected."""
    return (classified.groupBy("file_name", "target_table")
            .agg(F.count_if(F.col("status").isin(GOOD, BAD)).alias("data_lines"),
                 F.count_if(F.col("status") == GOOD).alias("rows_loaded"),
                 F.count_if(F.col("status") == BAD).alias("rows_rejected")))


def unknown_files(lines: DataFrame) -> DataFrame:
    """(file_name, lines) of the delivered files that name no bronze table."""
    return lines.where(target_table("file_name").isNull()).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of real CSV files below ``folder``, numbered by position: file_name, line_no, line, received_at.

    ``file_name`` keeps the last folder (``crm/cust_info_000101.csv``).  A file
    may be read in several blocks; lines are numbered inside each block and
    shifted by the lines of the blocks before it, so no task handles more than
    one block.  ``received_at`` is the file's modification time.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n").select(
        F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)\z", 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"), F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))
        .checkpoint())
    blocks = lines.groupBy("file_name", "__block").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("file_name", "__block").orderBy("__id")
    return lines.join(offsets, ["file_name", "__block"]).select(
        "file_name", (F.col("__before") + F.row_number().over(inside)).cast("bigint").alias("line_no"), "line",
        "received_at")


# ------------------------------------------------------------ SQL statements

def _classified_sql() -> str:
    """DuckDB statement judging delivered lines by the same rules."""
    def f(i: int) -> str:
        return f"fields[{i + 1}]"

    counts, values, widths = [], [], []
    for table, schema in BRONZE.items():
        n = len(schema.fields)
        checks_v, checks_w = [], []
        for i, fld in enumerate(schema.fields):
            k = _kind(fld.dataType)
            if k in ("L", "I"):
                cast = "BIGINT" if k == "L" else "INTEGER"
                checks_v.append(f"({f(i)} = '' OR (regexp_full_match({f(i)}, '-?[0-9]+') "
                                f"AND TRY_CAST({f(i)} AS {cast}) IS NOT NULL))")
            elif k == "D":
                checks_v.append(f"({f(i)} = '' OR (regexp_full_match({f(i)}, "
                                f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
                                f"try_strptime({f(i)}, '%Y-%m-%d') IS NOT NULL))")
            else:
                checks_w.append(f"length({f(i)}) <= {width_of(fld.name)}")
        counts.append(f"WHEN '{table}' THEN len(fields) = {n}")
        values.append(f"WHEN '{table}' THEN {' AND '.join(checks_v) or 'TRUE'}")
        widths.append(f"WHEN '{table}' THEN {' AND '.join(checks_w) or 'TRUE'}")
    names = ", ".join(f"'{t}'" for t in BRONZE)
    return f"""
    WITH t AS (
      SELECT file_name, line_no,
             CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                  ELSE line END AS text,
             regexp_extract(file_name, '^(crm|erp)/(.+)_[^_/]*$', 1) || '_' ||
             regexp_extract(file_name, '^(crm|erp)/(.+)_[^_/]*$', 2) AS tt
      FROM extract_lines),
    s AS (
      SELECT file_name, line_no, text, CASE WHEN tt IN ({names}) THEN tt END AS target_table,
             string_split(text, ',') AS fields FROM t),
    r AS (
      SELECT *,
        CASE WHEN line_no = 1 OR text = '' OR target_table IS NULL THEN NULL
             WHEN NOT (CASE target_table {' '.join(counts)} END) THEN 'field_count'
             WHEN NOT (CASE target_table {' '.join(values)} END) THEN 'bad_value'
             WHEN NOT (CASE target_table {' '.join(widths)} END) THEN 'too_long' END AS reason
      FROM s)
    SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank'
                   WHEN reason IS NULL THEN 'good' ELSE 'bad' END AS status
    FROM r"""


CLASSIFIED_LINES_SQL = _classified_sql()

CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, text AS line, target_table, reason
FROM ({CLASSIFIED_LINES_SQL}) c WHERE status = 'bad'
"""

LOAD_BRONZE_SQL = f"""
SELECT file_name, target_table,
       count(*) FILTER (WHERE status IN ('good', 'bad')) AS data_lines,
       count(*) FILTER (WHERE status = 'good') AS rows_loaded,
       count(*) FILTER (WHERE status = 'bad') AS rows_rejected
FROM ({CLASSIFIED_LINES_SQL}) c WHERE target_table IS NOT NULL
GROUP BY file_name, target_table
"""

CSV_BULK_LOAD_SQL = f"""
SELECT file_name, line_no, nullif(fields[1], '') AS sls_ord_num,
       nullif(fields[2], '') AS sls_prd_key, CAST(nullif(fields[3], '') AS BIGINT) AS sls_cust_id,
       CAST(nullif(fields[4], '') AS INTEGER) AS sls_order_dt,
       CAST(nullif(fields[5], '') AS INTEGER) AS sls_ship_dt,
       CAST(nullif(fields[6], '') AS INTEGER) AS sls_due_dt,
       CAST(nullif(fields[7], '') AS INTEGER) AS sls_sales,
       CAST(nullif(fields[8], '') AS INTEGER) AS sls_quantity,
       CAST(nullif(fields[9], '') AS INTEGER) AS sls_price
FROM ({CLASSIFIED_LINES_SQL}) c
WHERE status = 'good' AND target_table = 'crm_sales_details'
"""

RECONCILE_ROW_COUNTS_SQL = f"""
SELECT target_table AS table_name, CAST(sum(data_lines) AS BIGINT) AS file_rows,
       CAST(sum(rows_loaded) AS BIGINT) AS table_rows,
       CAST(sum(data_lines) - sum(rows_loaded) AS BIGINT) AS difference
FROM ({LOAD_BRONZE_SQL}) b GROUP BY target_table
"""
