"""JSON helpers: parsing once per record, object tests and field-name sets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, LongType, StringType, StructField, StructType,
                               VariantType)

# Spark's parser also takes single quotes and bare NaN unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _open(kind: DataType, as_written: tuple[str, ...]) -> DataType:
    """``kind`` with each string read as a variant, which remembers what type it was."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, f.dataType if f.name in as_written else _open(f.dataType, as_written))
                           for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_open(kind.elementType, as_written))
    return VariantType() if isinstance(kind, StringType) else kind


def _strict(value: Column, kind: DataType, as_written: tuple[str, ...]) -> Column:
    """The value of an opened type as ``kind``; a string field that held anything else is null."""
    if isinstance(kind, StructType):
        fields = [(value[f.name] if f.name in as_written else _strict(value[f.name], f.dataType, as_written)).alias(f.name)
                  for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda entry: _strict(entry, kind.elementType, as_written))
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")) if isinstance(kind, StringType) else value


def once(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)``, with ``value`` computed a single time however often it is used there."""
    return F.get(F.transform(F.array(value), build), 0)


def _alone(text: Column, kind: DataType, build: Callable[[Column], Column]) -> Column:
    """``build`` of the text's JSON object, null if there is none or anything else beside it.

    Spark's parsers stop at the end of the first value and would take an object with other
    text after it. So the text is parsed as the only element of a list, followed by the
    text's hash: both are found only if nothing in the text closes the list or adds to it.
    """
    end = F.xxhash64(text)
    framed = F.concat(F.lit('{"list":['), text, F.lit('],"end":'), end.cast("string"), F.lit("}"))
    schema = StructType([StructField("list", ArrayType(kind)), StructField("end", LongType())])
    return once(F.struct(F.from_json(framed, schema, STRICT).alias("read"), end.alias("end")), lambda both: F.when(
        (both["read"]["end"] == both["end"]) & (F.size(both["read"]["list"]) == 1), build(both["read"]["list"][0])))


def parse_object(text: Column, schema: StructType, as_written: tuple[str, ...] = ()) -> Column:
    """A JSON object as a struct. A field of another type than ``schema`` says is null, also
    where a string is expected; only the fields in ``as_written`` take any value, as text."""
    return _alone(text, _open(schema, as_written), lambda value: _strict(value, schema, as_written))


def expand_parsed(df: DataFrame, text: Column, schema: StructType, keep: list[str],
                  as_written: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``text`` once per row and add the schema's fields as columns.

    The parse is wrapped in a one-element ``inline`` so that filters on the parsed
    fields, which Catalyst pushes below projections, do not copy ``from_json`` once per
    field (a two-level decode with a null filter otherwise evaluates it many times).
    """
    return df.select(*keep, F.inline(F.array(parse_object(text, schema, as_written))))


def is_json_object(text: Column) -> Column:
    """True when the text is a well-formed JSON object and nothing else."""
    nothing = StructType([StructField("", BooleanType())])
    return F.coalesce(_alone(text, nothing, lambda value: value.isNotNull()), F.lit(False))


def field_names(text: Column) -> Column:
    """The top-level field names of a JSON object, distinct and sorted by code point;
    null when the text is null, empty, malformed or not an object."""
    return F.when(is_json_object(text), F.array_sort(F.array_distinct(F.json_object_keys(text))))
