"""Play record to message bytes and back.

Encoding writes one compact UTF-8 JSON object with every field, nulls
included. Decoding reads a message value against the fixed play record: every
message gives a row, and a field whose JSON type is wrong is NULL on its own
without taking the rest of the record with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelog.functions.json_values import get, integer_value, is_object_text, parse_json_text, variant_kind
from tunelog.schema import PLAY_FIELDS, PlayField

# schema_of_variant names of an array whose elements are all strings or nulls.
_STRING_ARRAYS = ("ARRAY<STRING>", "ARRAY<VOID>")

_SPACE = r"[ \t\r\n]*"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def encode_record(columns: list[str] | tuple[str, ...]) -> Column:
    """JSON object of the named columns as UTF-8 bytes, nulls written out."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def quoted_numbers(text: Column, fields: tuple[PlayField, ...] = PLAY_FIELDS) -> Column:
    """JSON text in which numbers in text fields are strings, so that ``5.10`` isn't read as ``5.1``.

    Fields of the same names in nested objects change with them; the text stays as valid or invalid as it was.
    """
    names = "|".join(f.name for f in fields if isinstance(f.dtype, T.StringType))
    pattern = f'("(?:{names})"{_SPACE}:{_SPACE})({_NUMBER})(?={_SPACE}[,}}])'
    return F.regexp_replace(text, pattern, '$1"$2"')


def parsed_message(value: Column) -> Column:
    """The message value parsed as one whole JSON text (any kind), or NULL."""
    return parse_json_text(value.cast("string"))


def _field_is_mistyped(field: PlayField, fv: Column) -> Column:
    """True when a present, non-null field has the wrong JSON type."""
    kind = variant_kind(fv)
    if isinstance(field.dtype, T.ArrayType):
        wrong = ~F.schema_of_variant(fv).isin(*_STRING_ARRAYS)
    elif isinstance(field.dtype, T.LongType):
        wrong = kind != "BIGINT"
    else:
        wrong = kind.isin("OBJECT", "ARRAY")
    return fv.isNotNull() & (kind != "VOID") & wrong


def _field_value(field: PlayField, fv: Column) -> Column:
    """The field read from its variant, NULL when absent, null or mistyped."""
    if isinstance(field.dtype, T.ArrayType):
        ok = F.schema_of_variant(fv).isin(*_STRING_ARRAYS)
        return F.when(ok, F.try_variant_get(fv, "$", "array<string>"))
    if isinstance(field.dtype, T.LongType):
        return integer_value(fv)
    return F.when(~variant_kind(fv).isin("OBJECT", "ARRAY"), F.try_variant_get(fv, "$", "string"))


def record_fields(v: Column, fields: tuple[PlayField, ...] = PLAY_FIELDS) -> list[Column]:
    """What a parsed message holds under the name of each play-record field, for :func:`decoded_fields`.

    Field names match exactly, so ``Song_Name`` does not fill ``song_name``; unknown fields are ignored.
    """
    return [get(v, f.name).alias(f"_{f.name}") for f in fields]


def decoded_fields(fields: tuple[PlayField, ...] = PLAY_FIELDS) -> list[Column]:
    """The play-record fields of a message, each aliased to its name, from its :func:`record_fields`.

    A number in a text field gives its text as written.
    """
    return [_field_value(f, F.col(f"_{f.name}")).alias(f.name) for f in fields]


def decode_problem(value: Column, parsed: Column, fields: tuple[PlayField, ...] = PLAY_FIELDS) -> Column:
    """Why a message value is not a complete, well-typed play record, or NULL.

    ``parsed`` is the value already parsed by :func:`parsed_message`. The first
    reason that applies: ``empty``, ``malformed``, ``not_object`` or
    ``mistyped``. Records that merely lack fields or carry extra ones pass.
    """
    is_object = is_object_text(value.cast("string"))
    mistyped = F.lit(False)
    for f in fields:
        mistyped = mistyped | F.coalesce(_field_is_mistyped(f, get(parsed, f.name)), F.lit(False))
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(~is_object, F.lit("not_object"))
        .when(mistyped, F.lit("mistyped"))
    )
