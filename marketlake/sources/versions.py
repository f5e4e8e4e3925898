"""Publish several tables as one version, so that readers always see tables that belong together.

A version's tables are written into a folder of their own, where no reader looks. A small
manifest then names them all. Readers follow the newest manifest, and since it appears in
one step, they see either all tables of the old version or all of the new one, also after
a crash at any point. Nothing is overwritten, so an earlier version can be brought back by
naming its folders again.

    <root>/versions/<id>/<table>/   the tables of one version, in Parquet
    <root>/manifests/<number>.json  what each publication or rollback made current
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources import filesystem


class Version(NamedTuple):
    """A published version: what it was made from, and the folder of each table."""

    number: int
    label: str
    tables: dict[str, str]
    #: The manifest that was current before this version was first published.
    before: int | None


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/manifests/{number:012d}.json"


def find_version(spark: SparkSession, root: str, number: int | None = None) -> Version | None:
    """The version that manifest ``number`` made current, by default the newest; None if there is none."""
    if number is None:
        names = [name for name in filesystem.list_names(spark, f"{root}/manifests") if name.endswith(".json")]
        if not names:
            return None
        number = int(max(names).removesuffix(".json"))
    stored = json.loads(filesystem.read_text(spark, _manifest_path(root, number)))
    return Version(number, stored["label"], stored["tables"], stored["before"])


def _make_current(spark: SparkSession, root: str, label: str, tables: dict[str, str], over: int | None, before: int | None) -> Version:
    """Add the manifest after number ``over``; fails if another one has taken its place meanwhile."""
    version = Version((over or 0) + 1, label, tables, before)
    content = json.dumps({"label": label, "tables": tables, "before": before})
    # Written under a name that readers skip, then renamed as a whole.
    draft = f"{root}/manifests/_{uuid.uuid4().hex}"
    filesystem.write_text(spark, draft, content)
    filesystem.rename(spark, draft, _manifest_path(root, version.number))
    return version


class Draft:
    """A version in the making: write its tables one by one, then publish them together."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root.rstrip("/")
        self._folder = f"versions/{uuid.uuid4().hex}"
        self._tables: dict[str, str] = {}
        self._over = find_version(spark, self._root)

    def write(self, name: str, table: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
        """Write one table and return a scan of it, for tables that are computed from it.

        With ``cluster_by`` every file holds one range of these columns, in order, so that
        a reader of a few values skips all other files by their statistics.
        """
        path = f"{self._folder}/{name}"
        stored = table.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by) if cluster_by else table
        stored.write.parquet(f"{self._root}/{path}")
        self._tables[name] = path
        return self._spark.read.schema(table.schema).parquet(f"{self._root}/{path}")

    def publish(self, label: str) -> Version:
        """Make the tables written so far current, all at once."""
        number = self._over.number if self._over else None
        return _make_current(self._spark, self._root, label, self._tables, number, number)


def read_version(spark: SparkSession, root: str, number: int | None = None) -> dict[str, DataFrame]:
    """Scans of all tables of one version, by default the current one."""
    version = find_version(spark, root.rstrip("/"), number)
    if version is None:
        raise FileNotFoundError(f"nothing is published in {root}")
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{path}") for name, path in version.tables.items()}


def roll_back(spark: SparkSession, root: str) -> Version:
    """Bring back the version before the current one, without computing it again.

    A second call goes back one more version. Fails if there is none.
    """
    root = root.rstrip("/")
    current = find_version(spark, root)
    if current is None or current.before is None:
        raise ValueError(f"no earlier version in {root}")
    earlier = find_version(spark, root, current.before)
    return _make_current(spark, root, earlier.label, earlier.tables, current.number, earlier.before)
