"""Header-name normalisation, as Column expressions and as plain strings.

``cleanse`` is the pipeline's rule (trim, lower-case, anything outside
``a-z0-9_`` becomes ``_``, then ``_id_marca`` becomes ``id_marca``, the name a
byte-order mark leaves). ``squash`` is the script's rule (delete spaces, then
lower-case).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import strip_space

_OUTSIDE = re.compile(r"[^a-z0-9_]")
# The one rename the load applies after cleansing.
RENAMES = {"_id_marca": "id_marca"}


def cleanse_name_col(c: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(strip_space(c)), "[^a-z0-9_]", "_")
    out = cleaned
    for old, new in RENAMES.items():
        out = F.when(cleaned == F.lit(old), F.lit(new)).otherwise(out)
    return out


def squash_name_col(c: Column) -> Column:
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def cleanse_name(name: str) -> str:
    cleaned = _OUTSIDE.sub("_", name.strip().lower())
    return RENAMES.get(cleaned, cleaned)


def squash_name(name: str) -> str:
    return name.replace(" ", "").lower()


def _unique(names: list[str]) -> list[str]:
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return names


def cleanse_column_names(df):
    """Rename every column by the pipeline rule; two names may not collide."""
    return df.toDF(*_unique([cleanse_name(n) for n in df.columns]))


def squash_column_names(df):
    """Rename every column by the script rule; two names may not collide."""
    return df.toDF(*_unique([squash_name(n) for n in df.columns]))
