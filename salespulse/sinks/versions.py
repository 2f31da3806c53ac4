"""A table kept as a list of loads, with every earlier state readable.

Each load adds a folder of Parquet files, which is never changed afterwards. A version is a set of
loads. The catalog holds the table as a view over the current version's loads, and the view's properties list
all versions, so one catalog change publishes a load: readers see all of it or nothing. A load that was
stopped leaves a folder that no version names.

Versions share the folders of their loads, so publishing costs the size of the new load, not that of the table.
Gather the loads into one with ``replace`` before they come to many hundreds, as the view names each. One
writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD = "load"
_VERSION = "version."
_NO_LOAD = "none"


class VersionedTable:
    """The table ``name``, whose files lie under ``root``, partitioned by the text columns in ``partitions``."""

    def __init__(self, spark: SparkSession, name: str, root: str, schema: T.StructType, partitions: tuple[str, ...] = ()):
        self.spark, self.name, self.root, self.schema, self.partitions = spark, name, root, schema, partitions

    def create(self) -> None:
        """Publish the empty table as version 0. An empty file keeps the columns known while no load has rows."""
        folder = "/".join([self.root, f"{LOAD}={_NO_LOAD}", *(f"{c}={_NO_LOAD}" for c in self.partitions)])
        columns = [f for f in self.schema if f.name not in self.partitions]
        self.spark.createDataFrame([], T.StructType(columns)).write.parquet(folder)
        self._publish(0, {0: []})

    def versions(self) -> dict[int, list[str]]:
        """The loads of every version, by number."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return {int(r["key"].removeprefix(_VERSION)): r["value"].split(",") if r["value"] else []
                for r in rows if r["key"].startswith(_VERSION)}

    def current(self) -> int:
        """The number of the version that readers see."""
        return int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('current')").first()["value"])

    def read(self, version: int | None = None, details: bool = False) -> DataFrame:
        """The rows of a version, the current one by default; ``details`` adds each row's ``load`` and ``file``."""
        loads = self.versions()[self.current() if version is None else version]
        declared = T.StructType(self.schema.fields + [T.StructField(LOAD, T.StringType())])
        rows = self.spark.read.schema(declared).parquet(self.root).where(F.col(LOAD).isin(loads or [_NO_LOAD]))
        return rows.select(*self.schema.names, *[LOAD, F.col("_metadata.file_path").alias("file")] * details)

    def add(self, rows: DataFrame) -> int:
        """Publish the current version with ``rows`` added; returns the new version's number."""
        return self._next(self.versions()[self.current()] + [self._write(rows)])

    def replace(self, rows: DataFrame) -> int:
        """Publish ``rows`` as the whole table; returns the new version's number."""
        return self._next([self._write(rows)])

    def go_back(self, version: int) -> None:
        """Show readers an earlier version again; later ones stay readable."""
        self._publish(version, self.versions())

    def forget_others(self) -> list[str]:
        """Keep the current version only; returns the folders that no version needs any more."""
        versions, current = self.versions(), self.current()
        kept = versions[current]
        self._publish(current, {current: kept})
        return [f"{self.root}/{LOAD}={x}" for x in sorted({x for loads in versions.values() for x in loads} - set(kept))]

    def _write(self, rows: DataFrame) -> str:
        load = f"l{uuid.uuid4().hex[:12]}"  # never looks like a number
        rows.select(*self.schema.names).write.partitionBy(*self.partitions).parquet(f"{self.root}/{LOAD}={load}")
        return load

    def _next(self, loads: list[str]) -> int:
        versions = self.versions()
        number = max(versions) + 1
        self._publish(number, versions | {number: loads})
        return number

    def _publish(self, current: int, versions: dict[int, list[str]]) -> None:
        properties = {"current": current} | {f"{_VERSION}{n}": ",".join(loads) for n, loads in versions.items()}
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        typed = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema)
        loads = ", ".join(f"'{x}'" for x in versions[current] or [_NO_LOAD])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ({listed}) AS "
                       f"SELECT {typed} FROM parquet.`{self.root}` WHERE {LOAD} IN ({loads})")
