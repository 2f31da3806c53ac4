"""Detect the types of delivered columns from every value in them.

A reader that infers types from a sample, or from each file part on its own, can give one column different
types in different loads. Here each value is counted by its form. The counts of file parts add up, so the whole file decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_day_month_year, strip_space
from ..session import join_small
from .cleanse import file_layouts, repeats_header

FORMS = ["integers", "decimals", "dates", "texts"]


def value_form(raw: Column) -> Column:
    """Which of ``FORMS`` a field's text has, ignoring white space around it; NULL for an empty field."""
    text = strip_space(raw)
    whole = text.rlike(r"^[+-]?[0-9]+$")
    return (F.when(text == "", F.lit(None).cast("string"))
            .when(whole & (F.when(whole, text.try_cast("bigint")).isNotNull()), "integers")
            .when(text.rlike(r"^[+-]?[0-9]+\.[0-9]+$"), "decimals")
            .when(parse_day_month_year(text).isNotNull(), "dates")
            .otherwise("texts"))


def detected_type(integers: Column, decimals: Column, dates: Column, texts: Column) -> Column:
    """The narrowest type that fits all counted values; text when there are none."""
    return (F.when((texts > 0) | ((dates > 0) & (integers + decimals > 0)), "string")
            .when(dates > 0, "date").when(decimals > 0, "double").when(integers > 0, "bigint").otherwise("string"))


def detect_column_types(lines: DataFrame) -> DataFrame:
    """One row per file and header position: its name, how many values have each form, and the type.

    Lines with another number of fields than the header, and repeated headers, don't count.
    """
    layouts = file_layouts(lines).select("file_name", "names", "names_have_digit")
    body = lines.where("line_no > 1").select("file_name", "body", F.split("body", ";", -1).alias("fields"))
    data = (join_small(body, layouts, "file_name")
            .where((F.size("fields") == F.size("names")) & ~repeats_header()))
    values = data.select("file_name", F.posexplode(F.transform("fields", value_form)).alias("position", "form"))
    counts = values.groupBy("file_name", "position").agg(
        *[F.count(F.when(F.col("form") == form, 1)).alias(form) for form in FORMS])
    columns = layouts.select("file_name", F.posexplode("names").alias("position", "column_name"))
    found = columns.join(counts, ["file_name", "position"], "left").fillna(0, FORMS)
    return found.select("file_name", (F.col("position") + 1).cast("int").alias("position"), "column_name", *FORMS,
                        detected_type(*map(F.col, FORMS)).alias("detected_type"))
