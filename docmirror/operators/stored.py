"""Read, check, compare and merge the documents a search store holds.

Stored documents arrive as JSON text.  They are parsed once into Spark's
VARIANT type (``try_parse_json``), whose per-value type information lets each
field be converted strictly -- a JSON string in a numeric field, or a number
beyond the column's range, becomes null for that field only -- without a
Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmirror import schemas
from docmirror.functions.ids import canonical_uuid, packed_key, uuid_key
from docmirror.functions.json import index_action, strict_object
from docmirror.session import staged

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
INT_MIN, INT_MAX = -2_147_483_648, 2_147_483_647
FLOAT_MAX = 3.4028234663852886e38


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    t = _vtype(v)
    return t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _as_string(v: Column) -> Column:
    return F.when(_vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _as_double(v: Column) -> Column:
    return F.when(_is_number(v), F.try_variant_get(v, "$", "double"))


def _as_int(v: Column) -> Column:
    d = F.when(_is_number(v), F.try_variant_get(v, "$", "double"))
    t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.when((t >= INT_MIN) & (t <= INT_MAX), t.cast("int"))


def _as_array(v: Column) -> Column:
    return F.when(_vtype(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))


def _as_ref(v: Column) -> Column:
    return F.when(_vtype(v).startswith("OBJECT"),
                  F.struct(_as_string(_field(v, "id")).alias("id"),
                           _as_string(_field(v, "name")).alias("name")))


def _parsed_once(name: str) -> Column:
    """``_source`` as a variant object (see :func:`strict_object`), in a column of its own.

    Exploding an array of one keeps the optimizer from copying the parser to every
    place that reads the column.
    """
    return F.explode(F.array(strict_object(F.col("_source")))).alias(name)


def typed_field(v: Column, field: T.StructField) -> Column:
    """The value of ``field`` in variant object ``v``, converted to the field's type or null."""
    f = _field(v, field.name)
    dtype = field.dataType
    if isinstance(dtype, T.ArrayType):
        arr = _as_array(f)
        conv = _as_ref if isinstance(dtype.elementType, T.StructType) else _as_string
        return F.transform(arr, conv).cast(dtype)
    if isinstance(dtype, T.IntegerType):
        return _as_int(f)
    if isinstance(dtype, T.DoubleType):
        return _as_double(f)
    return _as_string(f)


def parse_stored_documents(indexed_docs: DataFrame, index: str = "movies") -> DataFrame:
    """Stored documents of ``index`` read back into the typed document schema."""
    schema = schemas.COLLECTIONS[index]
    parsed = (indexed_docs.where(F.col("_index") == index)
              .select("_id", strict_object(F.col("_source")).alias("v"))
              .where(_vtype(F.col("v")).startswith("OBJECT")))
    return parsed.select("_id", *[typed_field(F.col("v"), f).alias(f.name) for f in schema.fields])


def _as_map(v: Column) -> Column:
    """The fields of a variant object by name; null for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _not_null(x: Column) -> Column:
    return x.isNotNull()


def _held_objects(values: Column) -> Column:
    """The objects among ``values`` and in arrays among them; the store takes one object for an array of one."""
    def held(v: Column) -> Column:
        inner = F.transform(F.try_variant_get(v, "$", "array<variant>"), _as_map)
        return F.concat(F.array(_as_map(v)), F.coalesce(inner, F.array().cast("array<map<string,variant>>")))
    return F.filter(F.flatten(F.transform(values, held)), _not_null)


def undeclared_fields(objects: Column, schema: T.StructType, prefix: str = "") -> Column:
    """Paths of the fields of ``objects`` (an array of maps) that ``schema`` does not declare.

    A field declared as a plain value declares no fields of its own, so an object
    found there counts as well.
    """
    keys = F.flatten(F.transform(objects, F.map_keys))
    parts = [F.transform(F.filter(keys, lambda k: ~k.isin(schema.names)) if schema.names else keys,
                         lambda k: F.concat(F.lit(prefix), k))]
    for f in schema.fields:
        inner = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else f.dataType
        inner = inner if isinstance(inner, T.StructType) else T.StructType([])
        held = _held_objects(F.filter(F.transform(objects, lambda m: F.try_element_at(m, F.lit(f.name))), _not_null))
        # The lambda gives the objects a name, so they are looked up once for all their fields.
        parts.append(F.flatten(F.transform(F.array(held), lambda o: undeclared_fields(o, inner, f"{prefix}{f.name}."))))
    return F.concat(*parts)


def _out_of_range(v: Column, dtype: T.DataType) -> Column:
    """True when a value is not a number that a column of ``dtype`` holds."""
    d = _as_double(v)
    if isinstance(dtype, T.IntegerType):
        return ~F.coalesce((F.floor(d) == d) & (d >= INT_MIN) & (d <= INT_MAX), F.lit(False))
    return ~F.coalesce(~F.isnan(d) & (F.abs(d) <= F.lit(FLOAT_MAX)), F.lit(False))


def _is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.IntegerType, T.DoubleType))


def enforce_mapping(indexed_docs: DataFrame) -> DataFrame:
    """Stored documents breaking their collection's strict mapping.

    ``undeclared``: sorted distinct paths of fields the mapping does not
    declare (nested ones as ``parent.child``); ``out_of_range``: numeric
    fields whose value does not fit the mapped type.
    """
    out = None
    for index, schema in schemas.COLLECTIONS.items():
        docs = (indexed_docs.where(F.col("_index") == index)
                .select("_index", "_id", _parsed_once("v")))
        is_obj = F.col("v").isNotNull()
        undeclared = F.when(is_obj, F.array_sort(F.array_distinct(undeclared_fields(F.array(_as_map(F.col("v"))), schema)))) \
            .otherwise(F.array(F.lit("_source")))
        bad = []
        for f in filter(_is_numeric, schema.fields):
            val = _field(F.col("v"), f.name)
            present = val.isNotNull() & (_vtype(val) != "VOID")
            bad.append(F.when(is_obj & present & _out_of_range(val, f.dataType), F.lit(f.name)))
        out_of_range = F.sort_array(F.array_compact(F.array(*bad))) if bad else F.array().cast("array<string>")
        faults = F.struct(undeclared.alias("undeclared"), out_of_range.alias("out_of_range"))
        part = (docs.select("_index", "_id", F.inline(F.array(faults)))
                .where((F.size("undeclared") > 0) | (F.size("out_of_range") > 0)))
        out = part if out is None else out.unionByName(part)
    return out


# --- strict reading -----------------------------------------------------------------

def _strict_ref(v: Column) -> Column:
    """``{id, name}`` with a canonical id, or null when anything about the object is wrong."""
    keys, id_, name = F.map_keys(_as_map(v)), canonical_uuid(_as_string(_field(v, "id"))), _as_string(_field(v, "name"))
    return F.when((F.size(keys) == 2) & id_.isNotNull() & name.isNotNull(), F.struct(id_.alias("id"), name.alias("name")))


def _strict_field(v: Column, field: T.StructField) -> Column:
    """The value of ``field``, or null unless it has exactly the declared type."""
    f, dtype = _field(v, field.name), field.dataType
    if isinstance(dtype, T.ArrayType):
        values = F.transform(_as_array(f), _strict_ref if isinstance(dtype.elementType, T.StructType) else _as_string)
        return F.when(~F.exists(values, lambda x: x.isNull()), values).cast(dtype)
    if _is_numeric(field):
        return F.when(~_out_of_range(f, dtype), _as_double(f).cast(dtype))
    return canonical_uuid(_as_string(f)) if field.name == "id" else _as_string(f)


def strict_documents(indexed_docs: DataFrame) -> DataFrame:
    """Stored documents with their typed fields and what keeps them from fitting their collection.

    Adds one column per field that any collection declares (null where it declares
    none) and ``faults``: the sorted names of fields that are missing, null, undeclared
    or of another type at any level, ``_source`` when the document is not one JSON
    object, and ``_index`` when the collection is unknown.  A document without faults
    fits completely; ids are canonical, other text is as stored.
    """
    every = {f.name: f for schema in schemas.COLLECTIONS.values() for f in schema.fields}
    columns = list(indexed_docs.columns)
    known = F.coalesce(F.col("_index").isin(*schemas.COLLECTIONS), F.lit(False))
    unknown = indexed_docs.where(~known)
    out = unknown.select(*columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in every.values()],
                         F.array(F.lit("_index")).alias("faults"))
    for index, schema in schemas.COLLECTIONS.items():
        docs = indexed_docs.where(F.col("_index") == index).select(*columns, _parsed_once("_v"))
        typed = docs.select(*columns, "_v", *[
            (_strict_field(F.col("_v"), f) if f.name in schema.names else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in every.values()])
        wrong = [F.when(F.col(n).isNull(), F.lit(n)) for n in schema.names]
        extra = F.filter(F.map_keys(_as_map(F.col("_v"))), lambda k: ~k.isin(schema.names))
        faults = F.when(F.col("_v").isNull(), F.array(F.lit("_source"))).otherwise(
            F.array_sort(F.concat(F.array_compact(F.array(*wrong)), extra)))
        out = out.unionByName(typed.withColumn("faults", faults).drop("_v"))
    return out


def restored_tables(documents: DataFrame) -> dict[str, DataFrame]:
    """The relational tables that typed ``documents`` were built from.

    ``documents`` are rows of :func:`strict_documents` without faults.  Of copies of a
    document the one indexed last counts, then the least ``_id``.  A person or genre
    is named by the document indexed last that mentions it, then by the least name.
    """
    rest = [c for c in documents.columns if c not in ("_index", "id")]
    newest = F.struct((-F.unix_micros("indexed_at")).alias("age"), F.col("_id"))
    docs = staged(documents.groupBy("_index", "id").agg(F.min_by(F.struct(*rest), newest).alias("d"))
                  .select("_index", "id", "d.*"), "documents")
    movies = docs.where("_index = 'movies'")
    age = (-F.unix_micros("indexed_at")).alias("age")

    def targets(index: str, fields: list[str]) -> DataFrame:
        """Names (and own descriptions) of the ids that documents of ``index`` or the ``fields`` of movies mention."""
        own = docs.where(F.col("_index") == index).select("id", "name", "description", age)
        named = movies.select(age, F.explode(F.concat(*fields)).alias("r")).select(
            "r.id", "r.name", F.lit(None).cast("string").alias("description"), "age")
        return own.unionByName(named).groupBy("id").agg(
            F.min_by("name", F.struct("age", "name")).alias("name"), F.max("description").alias("description"))

    people = {"actor": "actors", "writer": "writers", "director": "directors"}

    def credits(role: str, field: str) -> Column:
        return F.transform(field, lambda r: F.struct(r["id"].alias("person_id"), F.lit(role).alias("role")))

    credited = F.array_distinct(F.concat(*[credits(role, field) for role, field in people.items()]))
    return {
        "film_work": movies.select("id", "title", "description", F.col("imdb_rating").alias("rating"), "length"),
        "person": targets("persons", list(people.values())).select("id", F.col("name").alias("full_name")),
        "genre": targets("genres", ["genre"]),
        "person_film_work": movies.select(F.col("id").alias("film_work_id"), F.explode(credited).alias("c"))
        .select("film_work_id", "c.*"),
        "genre_film_work": movies.select(F.col("id").alias("film_work_id"), F.explode(F.array_distinct("genre.id")).alias("genre_id")),
    }


# --- comparing and merging collections ---------------------------------------------

def _canonical_value(v: Column, field: T.StructField) -> Column:
    """A comparable text form of one field: arrays as sorted sets, numbers by value."""
    f = _field(v, field.name)
    dtype = field.dataType
    if isinstance(dtype, T.ArrayType):
        arr = _as_array(f)
        elems = F.transform(arr, lambda e: F.to_json(e))
        return F.when(arr.isNotNull(), F.to_json(F.sort_array(F.array_distinct(elems)))) \
            .otherwise(F.to_json(f))
    if isinstance(dtype, (T.IntegerType, T.DoubleType)):
        return F.coalesce(_as_double(f).cast("string"), F.to_json(f))
    return F.to_json(f)


def _comparable(df: DataFrame, schema: T.StructType, prefix: str) -> DataFrame:
    # Parse once into its own column; the field projections then share it.
    parsed = df.select("_index", "_id", "_source", strict_object(F.col("_source")).alias("v"))
    v = F.col("v")
    cols = [F.col("_index"), F.col("_id"),
            F.coalesce(F.json_object_keys("_source"), F.array()).alias(prefix + "keys")]
    for f in schema.fields:
        cols.append(_canonical_value(v, f).alias(prefix + f.name))
    return parsed.select(*cols)


def index_diff(fresh: DataFrame, stored: DataFrame, exact_ids: bool = False) -> DataFrame:
    """Documents missing from the store, stale in it, or orphaned there.

    ``fresh`` and ``stored`` are ``(_index, _id, _source)``; stored ids are
    matched as UUID values, or as they are with ``exact_ids``.  Arrays compare as sets, numbers by value, other
    values as JSON.  ``fields`` lists the differing top-level fields of stale
    documents.
    """
    stored = stored.select("_index", "_id" if exact_ids else uuid_key("_id").alias("_id"), "_source")
    out = None
    for index, schema in schemas.COLLECTIONS.items():
        a = _comparable(fresh.where(F.col("_index") == index), schema, "a_")
        b = _comparable(stored.where(F.col("_index") == index), schema, "b_")
        j = a.join(b, ["_index", "_id"], "full_outer")
        in_a = F.col("a_keys").isNotNull()
        in_b = F.col("b_keys").isNotNull()
        declared = [f.name for f in schema.fields]
        checks = []
        for name in declared:
            has_a = F.coalesce(F.array_contains("a_keys", name), F.lit(False))
            has_b = F.coalesce(F.array_contains("b_keys", name), F.lit(False))
            differs = (has_a != has_b) | ~F.col("a_" + name).eqNullSafe(F.col("b_" + name))
            checks.append(F.when(differs, F.lit(name)))
        # Fresh documents hold declared fields only, so any other key is one-sided.
        extra = F.array_except(F.coalesce("b_keys", F.array().cast("array<string>")),
                               F.array(*[F.lit(n) for n in declared]))
        fields = F.sort_array(F.concat(F.filter(F.array(*checks), lambda x: x.isNotNull()), extra))
        status = (F.when(in_a & ~in_b, "missing").when(~in_a & in_b, "orphan")
                  .when(F.size(fields) > 0, "stale"))
        part = (j.select("_index", "_id", status.alias("status"),
                         F.when(status == "stale", fields).otherwise(F.array().cast("array<string>"))
                         .alias("fields"))
                .where(F.col("status").isNotNull()))
        out = part if out is None else out.unionByName(part)
    return out


def replace_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` with the rows of ``new`` in place of those with equal keys (nulls are equal).

    Both inputs are read once; ``new`` holds at most one row per key.
    """
    rest = [c for c in old.columns if c not in keys]
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    return (both.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_new").alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in rest]))


def repair_actions(wanted: DataFrame, held: DataFrame) -> DataFrame:
    """What brings ``held`` documents into agreement with the ``wanted`` ones: ``(_index, _id, action, _source, payload)``.

    ``index`` for documents that are missing or differ (compared as in
    :func:`index_diff`), ``delete`` for those no longer wanted, with the bulk lines of
    each.  Ids are matched as exact text, since the store keeps documents apart by it.
    """
    found = index_diff(wanted, held, exact_ids=True).select(
        "_index", "_id", F.when(F.col("status") == "orphan", "delete").otherwise("index").alias("action"))
    return with_payload(found.join(wanted, ["_index", "_id"], "left").select(
        "_index", "_id", "action", F.when(F.col("action") == "index", F.col("_source")).alias("_source")))


def with_payload(actions: DataFrame) -> DataFrame:
    """``actions`` (``_index, _id, action, _source``) with the bulk lines of each."""
    index_lines = F.concat_ws("\n", index_action("_index", "_id"), "_source")
    return actions.withColumn("payload", F.when(F.col("action") == "index", index_lines)
                              .otherwise(index_action("_index", "_id", "delete")))


def apply_actions(stored: DataFrame, actions: DataFrame) -> DataFrame:
    """``stored`` documents after the ``index`` and ``delete`` actions of :func:`repair_actions`."""
    both = _beside(stored, actions.select("_index", "_id", "action", "_source"))
    return both.where("action is null or action = 'index'").select("_index", "_id", *_merged(F.col("action").isNotNull()))


def _beside(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``stored`` documents and ``new`` rows side by side, in one join that reads either once; stored columns get the prefix ``_old``."""
    old = stored.select("_index", "_id", F.col("_source").alias("_old_source"), F.col("_version").alias("_old_version"))
    return old.join(new, ["_index", "_id"], "full_outer")


def _merged(is_new: Column) -> list[Column]:
    """Text and version of a document after the merge: a new one counts the version up."""
    version = F.when(is_new, F.coalesce(F.col("_old_version") + 1, F.lit(1))).otherwise(F.col("_old_version"))
    return [F.when(is_new, F.col("_source")).otherwise(F.col("_old_source")).alias("_source"),
            version.cast("bigint").alias("_version")]


def upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` bulk rows into ``stored`` documents by ``(_index, _id)``.

    New documents wholly replace stored ones (version + 1) or are created
    (version 1); stored documents without a new one are kept unchanged.
    Returns ``(_index, _id, _source, _version, origin)``.
    """
    is_new = F.col("_is_new").isNotNull()
    both = _beside(stored.withColumn("_id", uuid_key("_id")),
                   new.select("_index", "_id", "_source", F.lit(True).alias("_is_new")))
    return both.select("_index", "_id", *_merged(is_new), _origin(is_new))


def _origin(is_new: Column) -> Column:
    return (F.when(~is_new, "kept").when(F.col("_old_version").isNotNull(), "replaced").otherwise("created")
            .alias("origin"))


def upsert_keyed(stored: DataFrame, new: DataFrame, index: str) -> DataFrame:
    """:func:`upsert` for the documents of collection ``index`` alone, met by the packed id in ``_key`` of ``new``.

    New documents that already lie by this key stay there; only stored ones move.
    """
    old = stored.select(packed_key("_id").alias("_key"), uuid_key("_id").alias("_old_id"),
                        F.col("_source").alias("_old_source"), F.col("_version").alias("_old_version"))
    both = old.join(new.select("_key", "_id", "_source"), "_key", "full_outer")
    is_new = F.col("_id").isNotNull()
    return both.select(F.lit(index).alias("_index"), F.coalesce("_id", "_old_id").alias("_id"), *_merged(is_new),
                       _origin(is_new))


def store_lag(indexed_docs: DataFrame, entities: dict[str, DataFrame]) -> DataFrame:
    """Stored documents indexed before their source row's last change.

    ``entities`` maps a collection to its entity table (``id``, ``modified``).
    One row per stored document whose row changed after ``indexed_at``, with
    the lag in seconds: the store is behind for these documents.
    """
    stored = indexed_docs.select("_index", uuid_key("_id").alias("_id"), "indexed_at")
    out = None
    for index, table in entities.items():
        rows = table.select(F.lit(index).alias("_index"), uuid_key("id").alias("_id"), "modified")
        part = (stored.join(rows, ["_index", "_id"], "inner")
                .where(F.col("modified") > F.col("indexed_at"))
                .select("_index", "_id", "indexed_at", "modified",
                        ((F.unix_micros("modified") - F.unix_micros("indexed_at")) / F.lit(1e6))
                        .alias("lag_seconds")))
        out = part if out is None else out.unionByName(part)
    return out
