"""Document collections and other keyed tables, stored in parts that are published together.

All tables under one folder (a sink) share one list of their current files:

    <sink>/<table>/<write>/part=<k>/...   the rows whose key hashes to part k
    <sink>/_current/v00000007.json        which write holds each part of each table

A pass writes only the parts its rows fall into, beside the old ones, and then
puts out one new list.  Readers follow the newest list, so they see all tables
of a pass at once or none, and every untouched part keeps its files.  A stop
before the list is out leaves readers where they were.  One pass writes to a
sink at a time; overlapping ones are told apart when they publish, and the
later one fails and can be run again.

Paths go through Hadoop's FileSystem API, so the same code runs on local disk,
HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror import schemas
from docmirror.session import COMPRESSION

#: Rows a part should hold.  Tables that outgrow their parts are dealt anew over twice as many.
ROWS_PER_PART = 20_000

#: A table never has more parts than this, which bounds the published list.
MAX_PARTS = 1 << 15

#: Files that none of the newest lists names are removed, if this process wrote them.
KEPT_LISTS = 10

_LISTS = "_current"
_made: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def _list(spark: SparkSession, path: str, dirs: bool) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if bool(s.isDirectory()) == dirs)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    return _list(spark, path, dirs=True)


def new_folder(path: str) -> str:
    """Note that this process makes ``path``, which must be new, so that :func:`discard` may remove it."""
    _made.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made; any other path is left alone."""
    if path in _made:
        fs, jpath = _fs(spark, path)
        fs.delete(jpath, True)
        _made.remove(path)


# --- the published list ---------------------------------------------------------------

def _numbers(spark: SparkSession, root: str) -> list[int]:
    names = _list(spark, f"{root}/{_LISTS}", dirs=False)
    return [int(n[1:9]) for n in names if n.startswith("v") and n.endswith(".json")]


def _read_list(spark: SparkSession, root: str, number: int) -> dict:
    text = spark.read.text(f"{root}/{_LISTS}/v{number:08d}.json", wholetext=True).first()
    return json.loads(text[0])


def current_tables(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number of the newest list and its tables: name -> parts, schema and files.

    ``files`` maps a part's number to its folder (below ``root``) and its number of rows.
    """
    numbers = _numbers(spark, root)
    return (numbers[-1], _read_list(spark, root, numbers[-1])) if numbers else (0, {})


def _folders(tables: dict) -> set[str]:
    return {folder for table in tables.values() for folder, _ in table["files"].values()}


def part_of(keys: list[str], parts: int) -> Column:
    """Part that a row belongs to, from the hash of its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


class Change:
    """Changes to the tables of one sink that readers see all at once.

    :meth:`merge` writes the touched parts of one table anew; :meth:`publish` shows
    the result.  Tables of different names may be merged from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, rows_per_part: int = ROWS_PER_PART):
        self.spark, self.root, self.rows_per_part = spark, root.rstrip("/"), rows_per_part
        self.number, self.tables = current_tables(spark, self.root)
        self.changed = False

    def merge(self, name: str, schema: T.StructType, keys: list[str], new: DataFrame, rows: int,
              merged: Callable[[DataFrame, DataFrame], DataFrame],
              completed: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Replace the parts of table ``name`` that the rows of ``new`` fall into.

        ``merged(old, new)`` gives the full new content of those parts from the old
        one.  ``new`` is read more than once and should be a written table; at most
        ``rows`` of its keys are new to the table, which is created when absent.
        ``completed`` adds columns that follow from the others, after the rows have moved
        to their parts.
        """
        table = self.tables.get(name, {"parts": 1, "files": {}})
        files, parts = table["files"], table["parts"]
        if not rows and not files:
            return
        # Replaced rows count twice here, so parts may reach four times their size before they are split.
        total, slack = rows + sum(n for _, n in files.values()), 4 if files else 1
        while total > slack * parts * self.rows_per_part and parts < MAX_PARTS:
            parts *= 2
        if files and parts == table["parts"]:
            hit = {str(r[0]) for r in new.select(part_of(keys, parts)).distinct().collect()}
            if not hit:
                return
        else:
            hit = set(files)
        old = _read_files(self.spark, self.root, [files[k][0] for k in files if k in hit], schema)
        folder = new_folder(f"{self.root}/{name}/{uuid.uuid4().hex}")
        (completed(merged(old, new).repartition(part_of(keys, parts)))
         .select(*schema.names, part_of(keys, parts).alias("part")).write.partitionBy("part")
         .parquet(folder, compression=COMPRESSION))
        counts = []
        if list_dirs(self.spark, folder):
            counts = self.spark.read.parquet(folder).groupBy("part").count().collect()
        short = folder[len(self.root) + 1:]
        kept = {k: v for k, v in files.items() if k not in hit}
        fresh = {str(r["part"]): [f"{short}/part={r['part']}", r["count"]] for r in counts}
        self.tables[name] = {"parts": parts, "schema": schema.jsonValue(), "files": kept | fresh}
        self.changed = True

    def read(self, name: str) -> DataFrame:
        """The current rows of a table, with what this change has merged into it."""
        table = self.tables[name]
        return _read_files(self.spark, self.root, [f for f, _ in table["files"].values()],
                           T.StructType.fromJson(table["schema"]))

    def publish(self) -> None:
        """Show all merged tables to readers; does nothing when none changed."""
        if not self.changed:
            return
        if max(_numbers(self.spark, self.root), default=0) != self.number:
            raise RuntimeError(f"another pass wrote to {self.root} meanwhile; run this one again")
        fs, draft = _fs(self.spark, f"{self.root}/{_LISTS}/draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(self.tables).encode()))
        out.close()
        fs.rename(draft, _fs(self.spark, f"{self.root}/{_LISTS}/v{self.number + 1:08d}.json")[1])
        self.number, self.changed = self.number + 1, False
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Remove writes of this process of which the newest lists name no part."""
        mine = {p for p in _made if p.startswith(self.root + "/")}
        if len(mine) <= KEPT_LISTS:
            return
        named = set()
        for number in _numbers(self.spark, self.root)[-KEPT_LISTS:]:
            named |= {f"{self.root}/{f.rsplit('/', 1)[0]}" for f in _folders(_read_list(self.spark, self.root, number))}
        tables = tuple(f"{self.root}/{name}/" for name in self.tables)
        for path in mine - named:
            if path.startswith(tables):
                discard(self.spark, path)


def _read_files(spark: SparkSession, root: str, folders: list[str], schema: T.StructType) -> DataFrame:
    from docmirror.session import literal_frame
    if not folders:
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{f}" for f in folders])


# --- reading and writing whole tables ---------------------------------------------------

def collection_schema(model: T.StructType) -> T.StructType:
    """Columns of a stored collection: the document as JSON text with its version, then its declared fields."""
    return T.StructType(schemas.STORED_DOC.fields + [T.StructField(f.name, f.dataType) for f in model.fields])


def with_declared_fields(rows: DataFrame, model: T.StructType) -> DataFrame:
    """Add the declared fields read from ``_source``; values of another type give null."""
    return (rows.withColumn("_doc", F.from_json("_source", T.StructType([
        T.StructField(f.name, f.dataType) for f in model.fields])))
            .select(*schemas.STORED_DOC.names, *[F.col("_doc")[f.name].alias(f.name) for f in model.fields]))


def read_collection(spark: SparkSession, sink: str, index: str) -> DataFrame:
    """The current documents of ``index`` with their declared fields; an empty table when absent."""
    model = schemas.COLLECTIONS.get(index, T.StructType([]))
    return read_table(spark, f"{sink.rstrip('/')}/{index}", collection_schema(model))


def read_table(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The current rows of the table in ``folder``; ``schema`` is that of an absent table."""
    root, name = folder.rstrip("/").rsplit("/", 1)
    current = Change(spark, root)
    return current.read(name) if name in current.tables else _read_files(spark, root, [], schema)
