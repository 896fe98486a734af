"""Strict reading of JSON text against declared types; each text is parsed once.

Unlike ``from_json``, a value is taken only when its JSON type is the column's: a number is no
text, a quoted number is no number, and names or text in single quotes are no JSON.  Dates and
times are text in the forms ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss[.ffffff]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KINDS = [
    (T.StringType, "STRING"), (T.DateType, "STRING"), (T.TimestampNTZType, "STRING"), (T.BooleanType, "BOOLEAN"),
    (T.IntegerType, "BIGINT"), (T.LongType, "BIGINT"), (T.DoubleType, r"(BIGINT|DOUBLE|DECIMAL.*)"),
    (T.DecimalType, r"(BIGINT|DOUBLE|DECIMAL.*)"), (T.StructType, "OBJECT.*"),
]
_TIMES = {T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
          T.TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"}


def parse_object(text: Column) -> Column:
    """The variant of a text that is one complete JSON object, and null for any other text.

    The parser stops after the first value, so the text is read inside an object and inside a
    list: only a single value fits in both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    value = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def with_object(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the object that the column ``text`` holds.

    The one-element explode keeps the optimiser from moving the parse into every later use.
    """
    return rows.select("*", F.explode(F.array(parse_object(F.col(text)))).alias(name))


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.ArrayType):
        return f"ARRAY<({_kind(data_type.elementType)}|VOID)>"
    return next(kind for of, kind in _KINDS if isinstance(data_type, of))


def _fits(value: Column, schema: T.StructType) -> Column:
    """Whether an object's declared fields have the JSON types of their columns; missing ones and nulls do.

    The fields are checked in a loop over their names, which keeps generated code small.
    """
    held = F.try_variant_get(value, "$", "map<string,variant>")
    wanted = F.array(*(F.struct(F.lit(f.name).alias("name"), F.lit(f"^(VOID|{_kind(f.dataType)})$").alias("kind"))
                       for f in schema))
    kind = lambda name: F.schema_of_variant(F.try_element_at(held, name))
    fit = F.forall(wanted, lambda w: F.coalesce(F.regexp_like(kind(w["name"]), w["kind"]), F.lit(True)))
    as_type = lambda name, of: F.try_variant_get(F.try_element_at(held, name), "$", of)
    named = lambda of: [F.lit(f.name) for f in schema if type(f.dataType) is of]
    for time, form in _TIMES.items():
        if named(time):
            read = lambda text: text.isNull() | (text.rlike(form) & text.try_cast(time()).isNotNull())
            fit &= F.forall(F.array(*named(time)), lambda name: read(as_type(name, "string")))
    if named(T.IntegerType):
        small = lambda name: as_type(name, "bigint").between(-2**31, 2**31 - 1)
        fit &= F.forall(F.array(*named(T.IntegerType)), lambda name: F.coalesce(small(name), F.lit(True)))
    for field in schema:
        if isinstance(field.dataType, T.StructType):
            inner = F.try_variant_get(value, f"$.{field.name}", "variant")
            fit &= F.coalesce(_fits(inner, field.dataType), F.lit(True))
    return fit


def read_fields(value: Column, schema: T.StructType) -> tuple[Column, Column]:
    """The declared fields of an object as a struct, and whether all of them fit.  Others are ignored."""
    fields = F.try_variant_get(value, "$", schema.simpleString())
    return fields, F.coalesce(_fits(value, schema), F.lit(False)) & fields.isNotNull()
