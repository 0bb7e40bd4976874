"""A folder of versioned Parquet tables.

Parquet cannot be overwritten while it is being read, and a merge reads the
table it replaces.  Each write therefore goes to a new version folder
``<root>/<table>/v00000001``; Spark's output committer writes ``_SUCCESS`` once
the job has committed, and readers take the newest version that has it.  A
version is thus published in one atomic step and a failed write leaves the
previous version current.  One writer per table is assumed.

A store may be *seeded* from a folder of plain ``<table>.parquet`` exports:
until a table has a version of its own, reads fall back to the seed.

A large table that changes in known slices (the fact changes only in the date
ranges that a load touches) is kept in parts.  A write puts each part it holds
into a new folder and then publishes, as one new version of a small listing
table, which folder each part is in.  Parts that did not change stay where they
are, readers see the old or the new table as a whole, and a write that stops
before the listing is published changes nothing.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.sources import fs

_VERSION = re.compile(r"^v(\d{8})$")
_LISTING = "_parts"  # suffix of the table that lists a table's parts
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        found = []
        for child in fs.child_names(self.spark, self.table_path(name)):
            m = _VERSION.match(child)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def listing_path(self, name: str) -> str | None:
        """Names the current version of a table in parts; None if it is not in parts."""
        return self.current_path(f"{name}{_LISTING}")

    def parts(self, name: str, version: str | None = None) -> dict[str | None, str] | None:
        """The folder of each part of ``name`` by the part's value; None if not in parts.

        There are as many as the table has slices, such as months of a calendar.
        ``version`` is an earlier :meth:`listing_path`; the default is the current one.
        """
        listing = (self.read(f"{name}{_LISTING}") if version is None
                   else self.spark.read.parquet(version))
        if listing is None:
            return None
        return {r["part"]: f"{self.table_path(name)}/{r['folder']}" for r in listing.collect()}

    def current_path(self, name: str) -> str | None:
        """The newest committed version, else the seed export, else None."""
        for n in reversed(self._versions(name)):
            path = f"{self.table_path(name)}/v{n:08d}"
            if fs.exists(self.spark, f"{path}/_SUCCESS"):
                return path
        if self.seed:
            path = f"{self.seed}/{name}.parquet"
            if fs.exists(self.spark, path):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.parts(name) is not None or self.current_path(name) is not None

    def read(self, name: str, only: list | None = None) -> DataFrame | None:
        """The table, or None if it is missing or has no part yet.

        Of a table in parts, ``only`` names those to open; the rest is not read.
        """
        parts = None if name.endswith(_LISTING) else self.parts(name)
        if parts is not None:
            wanted = parts if only is None else {None if v is None else str(v) for v in only}
            folders = [folder for part, folder in parts.items() if part in wanted]
            return self.spark.read.parquet(*folders) if folders else None
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def read_or_empty(self, name: str, schema: T.StructType,
                      only: list | None = None) -> DataFrame:
        """The table, or an empty relation of ``schema`` when it is missing."""
        df = self.read(name, only)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def new_parts(self, name: str, df: DataFrame, by: str) -> dict[str | None, str]:
        """Write ``df`` in parts by the value of column ``by``, and give their folders.

        Readers of ``name`` do not see them until they are published.
        """
        batch = f"{self.table_path(name)}/parts/{uuid.uuid4().hex}"
        df.write.partitionBy(by).parquet(batch)
        values = {child.partition("=")[2]: f"{batch}/{child}"
                  for child in fs.child_names(self.spark, batch) if child.startswith(f"{by}=")}
        return {None if value == _NULL_PART else value: folder for value, folder in values.items()}

    def publish_parts(self, name: str, new: dict[str | None, str], replacing: list | None = None) -> None:
        """Show ``new`` parts of ``name`` instead of those of the same value and of ``replacing``."""
        gone = {None if v is None else str(v) for v in replacing or ()}
        old = {part: folder for part, folder in (self.parts(name) or {}).items() if part not in gone}
        root = f"{self.table_path(name)}/"
        listing = [(part, folder.removeprefix(root)) for part, folder in (old | new).items()]
        rows = self.spark.createDataFrame(listing, "part string, folder string")
        self.write(f"{name}{_LISTING}", rows.coalesce(1))

    def write_parts(self, name: str, df: DataFrame, by: str, replacing: list | None = None,
                    beside: dict[str | None, str] | None = None) -> None:
        """Replace the parts of ``name`` that ``df`` holds, by the value of column ``by``.

        Parts named in ``replacing`` go even if ``df`` holds no row of them.  ``beside``
        are :meth:`new_parts` to publish in the same step.
        """
        self.publish_parts(name, (beside or {}) | self.new_parts(name, df, by), replacing)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/v{version:08d}"

    def write(self, name: str, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as the next version of ``name``, or as ``version``; return its path."""
        if version is None:
            version = max(self._versions(name), default=0) + 1
        path = self.version_path(name, version)
        df.write.mode("overwrite").parquet(path)
        return path
