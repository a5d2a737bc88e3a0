"""Strict conformance of documents to their declared layouts.

Two entry points:

``conform_frame``   - a DataFrame of documents is checked against a declared
                      ``StructType`` at every depth before it is loaded:
                      undeclared fields are refused, missing ones are added
                      as null (or ``[]`` for arrays), types are coerced with
                      ``try_cast``. Structs are rebuilt by field name.
``conform_requests``- raw JSON bodies sent to an index are parsed as Spark
                      variants and validated field by field; every request
                      gets either a typed document or a rejection reason.

``from_json`` and ``DataFrame.to`` silently drop unknown fields, so neither
can enforce a strict layout; the variant form keeps every key visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


class StrictSchemaError(ValueError):
    """A document carries fields its target does not declare."""


# --------------------------------------------------------------------------
# DataFrames of documents
# --------------------------------------------------------------------------

def undeclared_fields(actual: T.DataType, declared: T.DataType, path: str = "") -> list[str]:
    """Paths of fields present in ``actual`` but not declared, at any depth."""
    if isinstance(actual, T.StructType) and isinstance(declared, T.StructType):
        names = {f.name: f for f in declared.fields}
        out = []
        for f in actual.fields:
            p = f"{path}.{f.name}" if path else f.name
            if f.name not in names:
                out.append(p)
            else:
                out.extend(undeclared_fields(f.dataType, names[f.name].dataType, p))
        return out
    if isinstance(actual, T.ArrayType) and isinstance(declared, T.ArrayType):
        return undeclared_fields(actual.elementType, declared.elementType, path + "[]")
    return []


def _conform_column(col: Column, actual: T.DataType, declared: T.DataType) -> Column:
    if actual == declared:
        return col
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            return F.lit(None).cast(declared)
        present = {f.name: f.dataType for f in actual.fields}
        fields = [
            (_conform_column(col[f.name], present[f.name], f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in declared.fields
        ]
        return F.when(col.isNull(), F.lit(None).cast(declared)).otherwise(F.struct(*fields))
    if isinstance(declared, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            return F.lit(None).cast(declared)
        return F.transform(col, lambda e: _conform_column(e, actual.elementType, declared.elementType))
    return col.try_cast(declared)


def conform_frame(df: DataFrame, schema: T.StructType, refuse_undeclared: bool = True) -> DataFrame:
    """``df`` in exactly the declared layout (S5, conform_strict).

    Raises ``StrictSchemaError`` when ``df`` has undeclared fields and
    ``refuse_undeclared`` is set. Missing arrays become ``[]``.
    """
    extra = undeclared_fields(df.schema, schema)
    if extra and refuse_undeclared:
        raise StrictSchemaError(f"undeclared fields: {', '.join(extra)}")
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = _conform_column(F.col(f"`{f.name}`"), present[f.name], f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, T.ArrayType):
            c = F.coalesce(c, F.array().cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def rejected_documents(df: DataFrame, index: str, schema: T.StructType) -> DataFrame:
    """Documents that cannot load, with ``index``, ``payload`` and ``error`` (S6)."""
    extra = undeclared_fields(df.schema, schema)
    payload = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                        {"ignoreNullFields": "false"})
    if extra:
        return df.select(F.lit(index).alias("index"), payload.alias("payload"),
                         F.lit("undeclared fields: " + ", ".join(extra)).alias("error"))
    return df.select(F.lit(index).alias("index"), payload.alias("payload"),
                     F.lit(None).cast("string").alias("error")).where(F.lit(False))


# --------------------------------------------------------------------------
# Raw JSON requests
# --------------------------------------------------------------------------

# Field kinds of a declared layout.
TEXT, RATING, TEXT_LIST = "text", "rating", "text_list"

DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def _is_array(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("ARRAY"), F.lit(False))


def _is_absent(v: Column) -> Column:
    """Missing key (SQL null) or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def _is_scalar(v: Column) -> Column:
    return ~_is_absent(v) & ~_is_object(v) & ~_is_array(v)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _keys(v: Column) -> Column:
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def _has_undeclared(v: Column, declared: list[str]) -> Column:
    """True when object ``v`` has a key outside ``declared``."""
    allowed = F.array(*[F.lit(n) for n in declared])
    return F.coalesce(F.size(F.array_except(_keys(v), allowed)) > 0, F.lit(False))


def _text(v: Column):
    """(value, bad) of a text field: strings, numbers and booleans as text."""
    value = F.when(_is_scalar(v), F.try_variant_get(v, "$", "string"))
    bad = ~_is_absent(v) & ~_is_scalar(v)
    return value, bad


def _rating(v: Column):
    """(value, bad) of a rating: a number, or a string holding a decimal number."""
    kind = _kind(v)
    is_string = F.coalesce(kind == "STRING", F.lit(False))
    is_number = F.coalesce(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False))
    text = F.try_variant_get(v, "$", "string")
    good_text = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    value = (F.when(is_number, F.try_variant_get(v, "$", "double"))
             .when(is_string & good_text, F.trim(text).try_cast("double")))
    bad = ~_is_absent(v) & ~is_number & ~(is_string & good_text)
    return value, bad


def _as_list(v: Column) -> Column:
    """Elements of an array value, or the value itself as a one-element array."""
    return (F.when(_is_array(v), F.try_variant_get(v, "$", "array<variant>"))
            .when(~_is_absent(v), F.array(v)))


def _text_list(v: Column):
    """(value, bad) of a list of texts; null elements stay."""
    items = _as_list(v)
    value = F.coalesce(
        F.transform(items, lambda e: F.when(_is_scalar(e), F.try_variant_get(e, "$", "string"))),
        F.array().cast("array<string>"))
    bad = _is_object(v) | F.coalesce(
        F.exists(items, lambda e: ~_is_absent(e) & ~_is_scalar(e)), F.lit(False))
    return value, bad


def _object_list(v: Column, fields: dict):
    """(value, undeclared, bad) of a list of objects with declared ``fields``."""
    items = _as_list(v)
    declared = list(fields)

    def element_value(e):
        parts = [_convert(_field(e, name), kind)[0].alias(name) for name, kind in fields.items()]
        return F.when(_is_object(e), F.struct(*parts))

    def element_bad(e):
        checks = [_convert(_field(e, name), kind)[2] for name, kind in fields.items()]
        inner = checks[0]
        for c in checks[1:]:
            inner = inner | c
        return (~_is_absent(e) & ~_is_object(e)) | (_is_object(e) & inner)

    def element_undeclared(e):
        nested = [_convert(_field(e, name), kind)[1] for name, kind in fields.items()
                  if isinstance(kind, dict)]
        out = _is_object(e) & _has_undeclared(e, declared)
        for c in nested:
            out = out | (_is_object(e) & c)
        return out

    value = F.transform(items, element_value)
    undeclared = F.coalesce(F.exists(items, element_undeclared), F.lit(False))
    bad = (_is_scalar(v)) | F.coalesce(F.exists(items, element_bad), F.lit(False))
    return value, undeclared, bad


def _convert(v: Column, kind):
    """(value, undeclared, bad) of one declared field."""
    if kind == TEXT:
        value, bad = _text(v)
        return value, F.lit(False), bad
    if kind == RATING:
        value, bad = _rating(v)
        return value, F.lit(False), bad
    if kind == TEXT_LIST:
        value, bad = _text_list(v)
        return value, F.lit(False), bad
    return _object_list(v, kind)


def _with_quoted_numbers(body: Column) -> Column:
    """JSON text with every number as a string, which keeps the number as it was written."""
    pieces = F.regexp_extract_all(body, F.lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++'), 0)
    return F.array_join(F.transform(pieces, lambda p: F.when(p.startswith('"'), p).otherwise(
        F.regexp_replace(p, r"-?[0-9][0-9.eE+-]*+", '"$0"'))), "")


REF_FIELDS = {"id": TEXT, "name": TEXT}

# The declared layouts of the three indexes, as field kinds.
LAYOUTS = {
    "movies": {
        "id": TEXT, "imdb_rating": RATING, "genre": REF_FIELDS, "title": TEXT,
        "description": TEXT, "director": TEXT_LIST, "actors_names": TEXT_LIST,
        "writers_names": TEXT_LIST, "actors": REF_FIELDS, "writers": REF_FIELDS,
    },
    "person": {"id": TEXT, "full_name": TEXT, "films": {"id": TEXT, "role": TEXT_LIST}},
    "genre": {"id": TEXT, "name": TEXT},
}


def conform_requests(requests: DataFrame, index: str) -> DataFrame:
    """Validate the requests of one index.

    Returns the request columns plus ``reason`` (null when accepted) and the
    document fields typed as declared (null when rejected).
    """
    layout = LAYOUTS[index]
    schema = schemas.DOCUMENT_SCHEMAS[index]
    parsed = requests.withColumn("_v", F.try_parse_json(F.col("body")))
    v = F.col("_v")
    converted = {name: _convert(_field(v, name), kind) for name, kind in layout.items()}
    # Text fields take a number as it is written, which the parsed value does not keep.
    written = F.try_parse_json(_with_quoted_numbers(F.col("body")))
    texts = {name: _convert(_field(F.col("_w"), name), kind)[0] for name, kind in layout.items() if kind != RATING}
    parsed = parsed.withColumn("_w", written)
    undeclared = _has_undeclared(v, list(layout))
    bad = F.lit(False)
    for name, (_, und, b) in converted.items():
        undeclared = undeclared | und
        bad = bad | b
    # The parser stops after the first value; inside brackets, what follows it is an error.
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), "body", F.lit("}"))).isNotNull()
    reason = (F.when(~_is_object(v) | ~whole, F.lit("malformed_json"))
              .when(undeclared, F.lit("undeclared_field"))
              .when(bad, F.lit("bad_value")))
    doc_cols = []
    for f in schema.fields:
        value = texts[f.name] if f.name in texts else converted[f.name][0]
        if isinstance(f.dataType, T.ArrayType):
            value = F.coalesce(value, F.array().cast(f.dataType))
        doc_cols.append(value.cast(f.dataType).alias(f.name))
    with_reason = parsed.withColumn("reason", reason)
    return with_reason.select(
        *requests.columns, "reason",
        *[F.when(F.col("reason").isNull(), c).alias(f.name)
          for c, f in zip(doc_cols, schema.fields)])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; redelivered copies are identical."""
    return requests.dropDuplicates(["request_id"])


def classify_requests(requests: DataFrame) -> dict[str, DataFrame]:
    """Per index, the conformed requests; plus ``rejected`` for every refused one."""
    reqs = distinct_requests(requests)
    out = {}
    rejects = reqs.where(~F.col("index_name").isin(list(LAYOUTS))).select(
        "request_id", "index_name", "doc_id", "body", F.lit("unknown_index").alias("reason"))
    for index in LAYOUTS:
        conformed = conform_requests(reqs.where(F.col("index_name") == index), index)
        out[index] = conformed
        rejects = rejects.unionByName(conformed.where(F.col("reason").isNotNull()).select(
            "request_id", "index_name", "doc_id", "body", "reason"))
    out["rejected"] = rejects
    return out


def latest_accepted(conformed: DataFrame, index: str) -> DataFrame:
    """Per ``doc_id``, the accepted document with the latest ``sent_at``, then request_id."""
    schema = schemas.DOCUMENT_SCHEMAS[index]
    accepted = conformed.where(F.col("reason").isNull())
    w = Window.partitionBy("doc_id").orderBy(F.col("sent_at").desc(), F.col("request_id").desc())
    return (accepted.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("doc_id", *schema.fieldNames()))
