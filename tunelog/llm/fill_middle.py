"""Texts rearranged to train a model that fills in the middle of a text.

A text is cut at two random places into prefix, middle and suffix, and written
with the middle last. One regular expression per row does the cutting: it
counts units from the start of the text with possessive quantifiers, so it
never goes back over what it has read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the three parts of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: One code point. Any other single regular-expression atom can be a unit, such as ``(?:\\s*+\\S++)`` for words.
CHARACTER = "."

# Units counted as one match; a match for each unit would make a string for each.
_BLOCK = 1024


def count_units(text: Column, unit: str = CHARACTER) -> Column:
    """Number of units matched one after another from the start of the text."""
    blocks = F.regexp_count(text, F.lit(rf"(?s)\G{unit}{{{_BLOCK}}}+"))
    rest = F.regexp_replace(text, rf"(?s)\A(?:{unit}{{{_BLOCK}}}+)++", "")
    return (blocks.cast("bigint") * _BLOCK + F.regexp_count(rest, F.lit(rf"(?s)\G{unit}"))).alias("n")


def _draws(seed: int) -> list[Column]:
    """Four 32-bit numbers drawn from the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: int = 1, unit: str = CHARACTER, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Every text, rearranged or plain: ``doc_id``, ``n``, ``form``, ``prefix``, ``middle`` and ``output``.

    ``n`` is the text's number of units, ``prefix`` and ``middle`` the number in those
    parts (null where the text stays plain). Cuts and forms depend on ``seed`` and
    ``doc_id`` alone, so equal texts of different documents are cut apart. Texts that
    are empty, null or hold one of the marks stay plain, and so do ``plain_percent`` of
    the others; of the rest, ``suffix_first_percent`` begin with the suffix. Other
    columns are ignored. A null ``doc_id`` draws like an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    one, two, plain, order = _draws(seed)
    units = docs.select("doc_id", text.alias("text"), count_units(text, unit))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(F.col("text"), F.lit(mark))
    form = (
        F.when((F.col("n") == 0) | marked | (plain % 100 >= 100 - plain_percent), PLAIN)
        .when(order % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    first, second = one % (F.col("n") + 1), two % (F.col("n") + 1)
    drawn = units.select("*", form.alias("form"), F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    pattern = F.concat(
        F.lit(rf"(?s)\A({unit}{{"), "a", F.lit(rf"}}+)({unit}{{"), F.col("b") - F.col("a"), F.lit(r"}+)(.*+)\z")
    )
    arranged = F.when(F.col("form") == SUFFIX_FIRST, f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(
        f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"
    )
    cut = F.col("form") != PLAIN
    return drawn.select(
        "doc_id",
        "n",
        "form",
        F.when(cut, F.col("a")).alias("prefix"),
        F.when(cut, F.col("b") - F.col("a")).alias("middle"),
        F.when(cut, F.regexp_replace("text", pattern, arranged)).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` has rearranged."""
    prefix_first = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\z", "$1$3$2")
    suffix_first = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\z", "$2$3$1")
    return F.when(form == PREFIX_FIRST, prefix_first).when(form == SUFFIX_FIRST, suffix_first).otherwise(output)
