"""Reading the customer JSON feed: each file is one top-level array of flat objects.

Each file is one row. Its content must be UTF-8 JSON, one array of objects and nothing after it;
invalid or truncated JSON, a leading byte-order mark, a top-level object or scalar, or a
non-object element makes the file unreadable. The file's columns are the union of its objects'
keys in first-seen order (``array_union`` keeps first appearances), and every element gives one
row of text values aligned with those keys: strings as they are, numbers exactly as written in the
file, booleans as JSON text, JSON null or a missing key as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A JSON string with its quotes.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

#: A number outside strings, after all that stands between it and the number before.
NUMBER = rf'\G((?:[^"0-9-]++|{STRING})*+)(-?[0-9][0-9.eE+-]*+)'

#: Put around numbers that are read as strings, to tell them from strings; a character that never stands for text.
MARK = "\ufdd0"


def _one_value(text: Column) -> Column:
    """Whether the text is a single JSON value: it can stand alone in an array, and as the only member of an object.

    Spark's JSON functions stop at the end of the first value. Text that closes one of the brackets early breaks the other.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1
    return F.coalesce(alone & member, F.lit(False))


def parse_json_files(files: DataFrame) -> DataFrame:
    """Per file: readable, keys (union in first-seen order), elements (JSON text), element_count."""
    bom = F.substring(F.hex(F.col("content")), 1, 6) == F.lit("EFBBBF")
    text = F.try_validate_utf8(F.col("content").cast("string"))
    strict = {"allowSingleQuotes": "false"}
    # Numbers become marked strings before parsing, which would rewrite them. Without the texts of its strings, an element that
    # has keys is an object, not a string that looks like one.
    parsed = (files
              .withColumn("_len", F.json_array_length(text))
              .withColumn("_elements", F.from_json(F.regexp_replace(text, NUMBER, f'$1"{MARK}$2{MARK}"'), "array<string>", strict))
              .withColumn("_bare", F.from_json(F.regexp_replace(text, STRING, '""'), "array<string>", strict))
              .withColumn("_keys", F.transform("_elements", lambda e: F.json_object_keys(e))))
    all_objects = F.forall("_bare", lambda e: F.json_object_keys(e).isNotNull())
    readable = (~bom) & F.col("_len").isNotNull() & F.col("_elements").isNotNull() & all_objects & _one_value(text)
    keys = F.aggregate("_keys", F.array().cast("array<string>"), lambda acc, k: F.array_union(acc, k))
    return (parsed
            .withColumn("readable", F.coalesce(readable, F.lit(False)))
            .select("file_name", "readable",
                    F.when(F.col("readable"), keys).alias("keys"),
                    F.when(F.col("readable"), F.col("_elements")).alias("elements"),
                    F.when(F.col("readable"), F.col("_len").cast("bigint")).alias("element_count")))


def json_rows(parsed: DataFrame) -> DataFrame:
    """One row per array element of a readable file: file_name, element_no, keys, values."""
    exploded = parsed.select("file_name", "keys", F.posexplode("elements").alias("_pos", "_element"))
    as_map = F.from_json(F.col("_element"), "map<string,string>")
    return exploded.select(
        "file_name", (F.col("_pos") + 1).cast("bigint").alias("element_no"), "keys",
        F.transform("keys", lambda k: F.regexp_replace(F.try_element_at(as_map, k), f'"?{MARK}"?', "")).alias("values"))


def value_of(keys: Column, values: Column, name: str) -> Column:
    """The value under key ``name``, or null when the file has no such key."""
    pos = F.array_position(keys, F.lit(name))
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))
