"""Versions of a stored warehouse: all five tables change together.

``<root>/versoes/<number>`` holds what one load has written, and
``_tabelas.json`` there says in which folders each table of that version lies: an
appending load names the earlier folders too, so nothing is copied.  A version is
current once an empty file that carries its number exists in
``<root>/versoes/_atual``; the file with the highest sequence counts.  Making an
empty file happens at once or not at all on every store, so readers see one whole
version, and a load that stops before it leaves the earlier one current.
Versions are never changed, and never deleted here.

A root without versions holds its tables plainly, as ``<root>/<table>`` or
``<root>/<table>.parquet``.  The first load into it registers these as version 1.
One load at a time may write to a root.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from cardstar.schema import WAREHOUSE_TABLES
from cardstar.sources import store


@dataclass(frozen=True)
class Version:
    """Folders of each table, and what appending loads have added: load id -> version and rows by table."""

    number: int
    tables: dict[str, list[str]]
    loads: dict[str, dict] = field(default_factory=dict)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a plainly stored table lies: ``<root>/<name>.parquet`` if that exists, else ``<root>/<name>``."""
    file_form = os.path.join(root, f"{name}.parquet")
    return file_form if store.exists(spark, file_form) else os.path.join(root, name)


def folder_of(root: str, number: int) -> str:
    return os.path.join(root, "versoes", f"{number:06d}")


def _markers(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """(sequence, version) of every change of the current version, oldest first."""
    found = [name.split("-") for name in store.names(spark, os.path.join(root, "versoes", "_atual"))]
    return sorted((int(part[0]), int(part[1])) for part in found if len(part) == 2 and "".join(part).isdigit())


def numbers(spark: SparkSession, root: str) -> list[int]:
    """Versions that were current at some time."""
    return sorted({number for _, number in _markers(spark, root)})


def read_version(spark: SparkSession, root: str, number: int | None = None) -> Version | None:
    """A published version, by default the current one; None if the root has no versions."""
    markers = _markers(spark, root)
    if number is None:
        if not markers:
            return None
        number = markers[-1][1]
    elif number not in {n for _, n in markers}:
        raise ValueError(f"{root} has no version {number}")
    told = json.loads(store.read_text(spark, os.path.join(folder_of(root, number), "_tabelas.json")))
    tables = {name: [path if ":/" in path else os.path.join(root, path) for path in paths] for name, paths in told["tabelas"].items()}
    return Version(number, tables, told["cargas"])


def plain_tables(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Full paths of the plainly stored tables of a root."""
    return {name: [store.full_path(spark, table_path(spark, root, name))] for name in WAREHOUSE_TABLES}


def stored_tables(spark: SparkSession, root: str, number: int | None = None) -> dict[str, list[str]]:
    """Folders of each table in one version, by default the current one, or where they are stored plainly."""
    version = read_version(spark, root, number)
    return version.tables if version else plain_tables(spark, root)


def begin(spark: SparkSession, root: str) -> int:
    """Reserve the number of a new version; what a stopped load has written keeps its own."""
    if not _markers(spark, root) and all(store.exists(spark, paths[0]) for paths in plain_tables(spark, root).values()):
        publish(spark, root, _reserve(spark, root), plain_tables(spark, root))
    return _reserve(spark, root)


def _reserve(spark: SparkSession, root: str) -> int:
    number = 1 + max((int(n) for n in store.names(spark, os.path.join(root, "versoes")) if n.isdigit()), default=0)
    while not store.create(spark, os.path.join(folder_of(root, number), "_reservada")):
        number += 1
    return number


def publish(spark: SparkSession, root: str, number: int, tables: dict[str, list[str]], loads: dict[str, dict] | None = None) -> None:
    """Say where the tables of a new version lie, and make it current.  Folders in the root move with it."""
    inside = store.full_path(spark, root) + "/"
    told = {name: [store.full_path(spark, path).removeprefix(inside) for path in paths] for name, paths in tables.items()}
    text = json.dumps({"tabelas": told, "cargas": loads or {}}, ensure_ascii=False, indent=1)
    store.write_text(spark, os.path.join(folder_of(root, number), "_tabelas.json"), text)
    _mark(spark, root, number)


def make_current(spark: SparkSession, root: str, number: int) -> None:
    """Let readers see an earlier version again; no version changes."""
    if read_version(spark, root, number).number != read_version(spark, root).number:
        _mark(spark, root, number)


def _mark(spark: SparkSession, root: str, number: int) -> None:
    sequence = 1 + max((s for s, _ in _markers(spark, root)), default=0)
    if not store.create(spark, os.path.join(root, "versoes", "_atual", f"{sequence:010d}-{number:06d}")):
        raise RuntimeError(f"another load is changing {root}")
