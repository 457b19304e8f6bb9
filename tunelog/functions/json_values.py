"""Column functions over JSON text and the VARIANT values parsed from it.

VARIANT keeps the one distinction the jobs need and ``from_json`` loses: a key
that is absent reads as SQL NULL, while a key holding JSON ``null`` reads as a
non-null variant whose value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed and carriage return.
JSON_SPACE = " \t\n\r"

# A whole JSON text whose value is null, false, zero, "", {} or [].
EMPTY_ANSWER = r'^\s*(null|false|""|\{\s*\}|\[\s*\]|-?0(\.0*)?([eE][+-]?[0-9]+)?)\s*$'


def json_path(path: str) -> str:
    """Turn a dotted path such as ``item.album.images[0].url`` into JSONPath."""
    return "$" if path in ("", "$") else "$." + path


def parse_json_text(text: Column) -> Column:
    """Parse text into a VARIANT, or NULL when it is not one whole JSON text.

    White space around the value is allowed. ``try_parse_json`` stops after the
    first value and ignores what follows. Only text that is one value parses both
    as an array's element and as an object's field. An object with a repeated key is
    valid; its last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(element.isNotNull(), F.try_variant_get(field, "$.v", "variant"))


def parse_closed_list(text: Column) -> Column:
    """Parse text as the first element of a list that a hash of the text closes; see :func:`only_value`."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def only_value(closed: Column, text: Column) -> Column:
    """The same as :func:`parse_json_text` of ``text``, from its :func:`parse_closed_list`.

    Text that is one whole value leaves the hash in second and last place. With the list in a
    column of its own, the text is parsed once instead of twice.
    """
    whole = (F.try_variant_get(closed, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(closed, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(closed, "$[0]", "variant"))


def is_object_text(text: Column) -> Column:
    """True when the text's first non-space character opens a JSON object."""
    return F.substring(F.ltrim(text, F.lit(JSON_SPACE)), 1, 1) == "{"


def is_empty_answer(text: Column) -> Column:
    """True when a JSON text holds null, false, 0, "", {} or []."""
    return text.rlike(EMPTY_ANSWER)


def get(v: Column, path: str, type_name: str = "variant") -> Column:
    """Value at ``path`` cast to ``type_name``; NULL when the path is absent."""
    return F.try_variant_get(v, json_path(path), type_name)


def has(v: Column, path: str) -> Column:
    """True when ``path`` can be reached, even if the value there is JSON null."""
    return get(v, path).isNotNull()


def variant_kind(v: Column) -> Column:
    """Top-level type name of a variant: OBJECT, ARRAY, STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def integer_value(v: Column) -> Column:
    """The variant as a bigint when it holds a JSON integer, else NULL.

    Text such as ``"5"`` and numbers with a fraction or an exponent are not
    integers, although a plain cast would coerce them.
    """
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def array_of_objects(v: Column, path: str, fields: list[str] | tuple[str, ...]) -> Column:
    """The array at ``path`` as structs of ``fields``, each field a VARIANT.

    An absent field is SQL NULL and a JSON null field a non-null variant, as
    with paths. An element that is null or not an object gives a NULL struct.
    NULL when the value at ``path`` is absent or not an array.
    """
    struct_type = ", ".join(f"`{f}`: variant" for f in fields)
    return get(v, path, f"array<struct<{struct_type}>>")


def array_pluck(objects: Column, field: str, type_name: str = "string") -> Column:
    """The ``field`` of every element of an array of objects, in order.

    Repeats and nulls are kept, so plucks of two fields of one array stay
    aligned position by position. No lambda is evaluated per element.
    """
    return objects.getField(field).cast(f"array<{type_name}>")


def all_have(objects: Column, field: str) -> Column:
    """True when every element of an array of objects has ``field``, even if null."""
    return F.size(F.array_compact(objects.getField(field))) == F.size(objects)

