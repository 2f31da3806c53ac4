"""A fresh namespace and folder for the tables one run maintains."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..session import work_dir
from ..sinks.tables import create_namespace


def fresh_namespace(spark: SparkSession, name: str) -> tuple[str, str]:
    """Create a uniquely named namespace under the session's checkpoint folder.

    Returns the namespace name and its root folder.
    """
    root = work_dir(spark, name)
    db = f"{name}_{uuid.uuid4().hex[:8]}"
    create_namespace(spark, db, f"{root}/warehouse")
    return db, root
