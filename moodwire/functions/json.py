"""Strict JSON field access.

Message values are parsed once into variant fields, so each field's JSON
type is known: a keyword must be a JSON string and a score a JSON number.
Wrongly typed, absent or null fields, and NaN numbers, read as null; a
null or unparsable value reads as all nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names of JSON integers and of other JSON numbers.
_INTEGER = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTION = ("FLOAT", "DOUBLE")


END = "_end"


def parse_values(df: DataFrame, fields: list[str]) -> DataFrame:
    """``df`` with its JSON ``value`` parsed for the named top-level fields, which ``field`` reads.

    Parsing is a step of its own, so all fields come from one parse.
    """
    fitting = ", ".join(f"`{f}`: variant" for f in fields)
    # As the first of two list entries: the parser ignores what follows a complete
    # value, so anything after the object would keep it from finding the second.
    # The second entry has a mark, so that a value that closes the list itself is found out too.
    listed = F.concat(F.lit("["), F.col("value"), F.lit(f',{{"{END}":1}}]'))
    return df.withColumn("_json", F.from_json(listed, f"array<struct<{fitting}, `{END}`: int>>", {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}))


def field(name: str) -> Column:
    """A field of a parsed value as a variant; null unless the value is one JSON object."""
    return F.when((F.size("_json") == 2) & (F.get("_json", F.lit(1))[END] == 1), F.get("_json", F.lit(0))[name])


def as_string(v: Column) -> Column:
    """The text of a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """A JSON number as double, else null; NaN reads as null."""
    kind = F.schema_of_variant(v)
    d = F.when(kind.isin(*_INTEGER, *_FRACTION) | kind.startswith("DECIMAL("), F.try_variant_get(v, "$", "double"))
    return F.when(~F.isnan(d), d)


def as_int(v: Column) -> Column:
    """A JSON integer that fits an INT, else null."""
    return F.when(F.schema_of_variant(v).isin(*_INTEGER), F.try_variant_get(v, "$", "int"))


def as_array(v: Column) -> Column:
    """A JSON array as array<variant>, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_sentence(v: Column) -> Column:
    """A sentence entry as (text, index, matrix); all null unless the entry is an object.

    The matrix keeps its length; entries that are not numbers read as null.
    """
    obj = F.try_variant_get(v, "$", "struct<text variant, index variant, matrix variant>")
    matrix = F.transform(as_array(obj["matrix"]), as_double)
    return F.struct(as_string(obj["text"]).alias("text"), as_int(obj["index"]).alias("index"),
                    matrix.alias("matrix"))


# The merged variant type of a well-formed sentence list: objects whose index is an
# integer, whose matrix holds only numbers and whose text is a string.
_WELL_FORMED = r"^ARRAY<OBJECT<index: BIGINT, matrix: ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>, text: STRING>>$"


def as_sentences(v: Column) -> Column:
    """A JSON array of sentence entries as array<struct<text, index, matrix>>, else null.

    A well-formed list, recognised from its merged variant type, is decoded
    with one typed cast; any other list is checked entry by entry.
    """
    typed = F.try_variant_get(v, "$", "array<struct<text: string, index: bigint, matrix: array<double>>>")
    fast = F.transform(typed, lambda e: F.struct(
        e["text"].alias("text"), e["index"].try_cast("int").alias("index"),
        F.transform(e["matrix"], lambda x: F.when(~F.isnan(x), x)).alias("matrix")))
    slow = F.transform(as_array(v), as_sentence)
    return F.when(F.schema_of_variant(v).rlike(_WELL_FORMED), fast).otherwise(slow)
