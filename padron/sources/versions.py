"""Versions of a whole warehouse, switched in at once.

A load writes its rows to folders of its own and then publishes one small
manifest that names, for every table, the folders the new version consists of.
The manifest appears by a single rename, so readers see either the version before or
the whole new one. A load that stops earlier leaves nothing that a
reader looks at; run again, it starts from the same version and ends as if never stopped.

Folders are shared: a version that replaces one school year names the other
years' folders of the version before. Rows keep all their columns inside the files
(a folder name would turn an empty school year into null), and earlier
versions stay readable as they were published. One load may run at a time.

Layout under the root: ``tables/<table>/<load>/part=<value>/`` and ``versions/<number>.json``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.sources.warehouse import PARTITION_COLUMNS

_PART = "part"


@dataclass
class Change:
    """New rows of a table. They replace the rows whose partition value is in ``replaced``, or all if it is None."""

    rows: DataFrame
    replaced: Sequence[str | None] | None = None


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path for it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the newest published version; 0 if there is none."""
    files, at = _files(spark, f"{root}/versions")
    names = [f.getPath().getName() for f in files.listStatus(at)] if files.exists(at) else []
    return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)


def _manifest(spark: SparkSession, root: str, version: int) -> dict:
    if version == 0:
        return {}
    return json.loads(spark.read.text(f"{root}/versions/{version:08d}.json", wholetext=True).first()[0])


def _read(spark: SparkSession, root: str, entry: dict, folders: Sequence[str]) -> DataFrame:
    schema = T.StructType.fromJson(entry["schema"])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{f}" for f in folders])


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """A table as of a version, the newest by default."""
    entry = _manifest(spark, root, version or current_version(spark, root))[table]
    return _read(spark, root, entry, entry["folders"])


def changed_rows(spark: SparkSession, root: str, table: str, version: int) -> tuple[DataFrame, DataFrame]:
    """(rows in new folders of a version, rows in folders that it no longer has); all other rows are the same."""
    entry, before = _manifest(spark, root, version)[table], _manifest(spark, root, version - 1).get(table)
    old = before["folders"] if before else []
    return (_read(spark, root, entry, sorted(set(entry["folders"]) - set(old))),
            _read(spark, root, before or entry, sorted(set(old) - set(entry["folders"]))))


def part_bytes(spark: SparkSession, root: str, table: str) -> dict[str | None, int]:
    """Bytes that the newest version of a table holds per partition value; empty without a version."""
    entry, sizes = _manifest(spark, root, current_version(spark, root)).get(table), {}
    for part, folder in zip(entry["parts"], entry["folders"]) if entry else ():
        files, at = _files(spark, f"{root}/{folder}")
        value = None if part == "none" else part[1:]
        sizes[value] = sizes.get(value, 0) + files.getContentSummary(at).getLength()
    return sizes


def _part_value(value):
    return F.coalesce(F.concat(F.lit("="), value), F.lit("none"))


def _write(spark: SparkSession, root: str, table: str, rows: DataFrame) -> list[tuple[str, str]]:
    """Write new rows; (partition value, folder) of what was written."""
    folder = f"tables/{table}/{uuid.uuid4().hex[:12]}"
    column = PARTITION_COLUMNS.get(table, (None,))[0]
    part = _part_value(F.col(column).cast("string")) if column else F.lit("none")
    rows.withColumn(_PART, part).write.partitionBy(_PART).parquet(f"{root}/{folder}")
    files, at = _files(spark, f"{root}/{folder}")
    names = [f.getPath().getName() for f in files.listStatus(at) if f.isDirectory()]
    unescape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    return [(unescape(n.removeprefix(f"{_PART}=")), f"{folder}/{n}") for n in sorted(names)]


def publish_version(spark: SparkSession, root: str, changes: Mapping[str, Change]) -> int:
    """Write the changes and switch to a version that has them; tables not named stay as they are. Returns its number."""
    version = current_version(spark, root) + 1
    tables = _manifest(spark, root, version - 1)
    for table, change in changes.items():
        kept = []
        if change.replaced is not None and table in tables:
            gone = {"none" if v is None else f"={v}" for v in change.replaced}
            kept = [(v, f) for v, f in zip(tables[table]["parts"], tables[table]["folders"]) if v not in gone]
        written = kept + _write(spark, root, table, change.rows)
        tables[table] = {"schema": change.rows.schema.jsonValue(), "parts": [v for v, _ in written],
                         "folders": [f for _, f in written]}
    files, draft = _files(spark, f"{root}/drafts/{uuid.uuid4().hex}.json")
    _, final = _files(spark, f"{root}/versions/{version:08d}.json")
    files.mkdirs(final.getParent())
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(tables).encode()))
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"version {version} of {root} was published by another load")
    return version
