"""Cleansing of delivered `;`-delimited sales lines into typed records.

Each file is read with its own header: line 1 names the fields, in any order
and with drift such as a byte-order mark, a stray space or lower case. The
header of every file is reduced to a small *layout* row (the position of each
of the six fields), which is joined back to the file's lines. The layout table
has one row per file, so it is broadcast once its size is checked; the lines
themselves are never shuffled for the join in that case.

Every data line ends in exactly one status:

* ``ignored``: blank or all-white-space, or a repeated copy of the header;
* ``rejected`` with a reason: ``fields`` (not exactly six fields, or the file
  has no usable header), ``integer`` (an id or the quantity is not a 32-bit
  decimal integer) or ``date`` (the date is not a real ``d/M/yyyy`` date);
* ``kept``, with the six typed values. Empty fields become NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_blank, strip_space, trimmed_date
from ..functions.names import cleanse_name, cleanse_name_col
from ..schemas import SALE_COLUMNS
from ..session import DEFAULT_BROADCAST_ROWS, join_small, spread_for_cpu

HEADER, KEPT, REJECTED, IGNORED = "header", "kept", "rejected", "ignored"
INTEGER_FIELDS = ("id_marca", "id_linha", "qtd_venda")
LABEL_FIELDS = ("marca", "linha")


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file: its cleansed header names and each field's 1-based position."""
    header = lines.where(F.col("line_no") == 1).select("file_name", F.col("body").alias("header"))
    with_names = header.select(
        "file_name",
        F.transform(F.split("header", ";", -1), cleanse_name_col).alias("names"))
    positions = [F.array_position("names", F.lit(c)).cast("int").alias(f"pos_{c}")
                 for c in SALE_COLUMNS]
    complete = ((F.size("names") == len(SALE_COLUMNS))
                & (F.size(F.array_distinct("names")) == len(SALE_COLUMNS)))
    for c in SALE_COLUMNS:
        complete = complete & (F.array_position("names", F.lit(c)) > 0)
    digits = F.array_join("names", ";").rlike("[0-9]")
    return with_names.select("file_name", "names", *positions, complete.alias("layout_ok"),
                             digits.alias("names_have_digit"))


def repeats_header():
    """Whether a line's fields, cleansed like a header, equal its file's header names.

    Cleansing keeps ASCII digits, so a line with a digit can only repeat a
    header whose names hold one; the per-field comparison (a higher-order
    function) then runs only for the few digit-free lines.
    """
    candidate = ~F.col("body").rlike("[0-9]") | F.coalesce(F.col("names_have_digit"), F.lit(False))
    same = F.transform(F.col("fields"), cleanse_name_col) == F.col("names")
    return F.coalesce(F.when(candidate, same), F.lit(False))


def integer_value(raw) -> "F.Column":
    """A 32-bit decimal integer with optional sign and surrounding white space, else NULL.

    The pattern check comes first: ``try_cast`` is exact but pays for an
    internal exception on text it cannot parse, and would also drop control
    characters at the ends.
    """
    return trimmed_integer(strip_space(raw))


def trimmed_integer(text) -> "F.Column":
    """``integer_value`` of text without surrounding white space."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def classify_lines(lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Tag every line with its status, reason and typed values.

    Line 1 of a file gets status ``header``. ``date_text`` is the raw date
    field of every line that splits into six fields under a usable header.

    Every field is trimmed and parsed once; whether a line is kept and its
    values both come from the parsed fields.
    """
    layouts = file_layouts(lines)
    joined = join_small(spread_for_cpu(lines), layouts, "file_name", "left", max_rows=max_broadcast_rows)
    fields = joined.withColumn("fields", F.split("body", ";", -1))

    # 1. Raw fields by the file's header positions, and the line's shape.
    raw = fields.select(
        "file_name", "line_no", "body", "arrived_at",
        (F.coalesce(F.col("layout_ok"), F.lit(False)) & (F.size("fields") == len(SALE_COLUMNS))).alias("shape_ok"),
        (F.col("line_no") == 1).alias("is_header"),
        (is_blank("body") | repeats_header()).alias("is_ignored"),
        *[F.get(F.col("fields"), F.col(f"pos_{c}") - 1).alias(f"raw_{c}") for c in SALE_COLUMNS])

    # 2. Every tested field trimmed, then parsed, each once.
    tested = (*INTEGER_FIELDS, "data_venda")
    trimmed = raw.select("*", *[strip_space(f"raw_{c}").alias(f"text_{c}") for c in tested])
    parsed = trimmed.select(
        "*",
        *[trimmed_integer(F.col(f"text_{c}")).cast("bigint").alias(f"value_{c}") for c in INTEGER_FIELDS],
        trimmed_date(F.col("text_data_venda")).alias("value_data_venda"))
    ok = {c: (F.col(f"text_{c}") == F.lit("")) | F.col(f"value_{c}").isNotNull() for c in tested}

    # 3. Status; the reason only matters for rejected lines.
    ints_ok = ok["id_marca"] & ok["id_linha"] & ok["qtd_venda"]
    status = (F.when(F.col("is_header"), F.lit(HEADER))
              .when(F.col("is_ignored"), F.lit(IGNORED))
              .when(F.col("shape_ok") & ints_ok & ok["data_venda"], F.lit(KEPT))
              .otherwise(F.lit(REJECTED)))
    reason = (F.when(F.col("status") != F.lit(REJECTED), F.lit(None).cast("string"))
              .when(~F.col("shape_ok"), F.lit("fields"))
              .when(~ints_ok, F.lit("integer"))
              .otherwise(F.lit("date")))
    tagged = parsed.withColumn("status", status).withColumn("reason", reason)

    # 4. Output: typed values only for kept lines; empty fields are NULL.
    kept = F.col("status") == F.lit(KEPT)
    value = {c: F.col(f"value_{c}") for c in tested}
    value.update({c: F.when(~is_blank(f"raw_{c}"), F.col(f"raw_{c}")) for c in LABEL_FIELDS})
    return tagged.select(
        "file_name", "line_no", "body", "arrived_at", "status", "reason",
        F.when(F.col("shape_ok"), F.col("raw_data_venda")).alias("date_text"),
        *[F.when(kept, value[c]).alias(c) for c in SALE_COLUMNS])


def kept_records(classified: DataFrame, *extra: str) -> DataFrame:
    """The typed records of kept lines, repeats included; ``extra`` names more columns to keep."""
    return classified.where(F.col("status") == KEPT).select(*SALE_COLUMNS, *extra)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines exactly as stored, with the reason."""
    return (classified.where(F.col("status") == REJECTED)
            .select("file_name", "line_no", "body", "reason"))


def parse_delimited(df: DataFrame, col: str, header: str, sep: str = ";") -> DataFrame:
    """Split a text column into string fields named by a header line, which is consumed.

    For a plain one-column read of a delimited file (``scan_text_lines``): the
    header's names are cleansed, lines that cleanse to the header are dropped,
    and ``_corrupt`` holds the lines that do not have as many fields as the
    header (their fields are NULL). The text column itself is dropped.
    """
    names = [cleanse_name(n) for n in header.split(sep)]
    fields = F.split(F.col(col), _quote_sep(sep), -1)
    repeated = F.transform(fields, cleanse_name_col) == F.array(*[F.lit(n) for n in names])
    has_digit = any(ch.isdigit() for n in names for ch in n)
    candidate = F.lit(True) if has_digit else ~F.col(col).rlike("[0-9]")
    body = df.where(~F.coalesce(F.when(candidate, repeated), F.lit(False)))
    split = body.withColumn("_f", F.split(F.col(col), _quote_sep(sep), -1))
    whole = F.size("_f") == len(names)
    return split.select(
        *[c for c in df.columns if c != col],
        *[F.when(whole, F.get(F.col("_f"), i)).alias(n) for i, n in enumerate(names)],
        F.when(~whole, F.col(col)).alias("_corrupt"))


def _quote_sep(sep: str) -> str:
    return re.escape(sep)
