"""Cleaning of JSON-encoded maps held in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import control_trim

DECIMAL_TYPE = "decimal(38,18)"


def strict_json(json_text: Column, schema: str) -> Column:
    """Parse text that is exactly one JSON value; anything else gives NULL.

    A plain parse ignores what follows the first value and accepts single quotes. So the text is parsed
    in two places that end differently. In an object, a mark after it is read only if the value is
    followed by nothing or by a comma; in a list, it is the only element only if no comma follows.
    """
    strict = {"allowSingleQuotes": "false"}
    in_object = F.from_json(F.concat(F.lit('{"value":'), json_text, F.lit(',"end":{"read":[1]}}')),
                            f"value {schema}, end struct<read:array<int>>", strict)
    in_list = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), "array<string>", strict)
    return F.when((in_object["end"]["read"][0] == 1) & (F.size(in_list) == 1), in_object["value"])


def clean_decimal_map(json_text: Column) -> Column:
    """JSON object text of decimal strings to ``map<string, decimal(38,18)>``.

    NULL, malformed or non-object JSON gives NULL. Entries whose value is JSON null or ``''``
    are dropped; the rest are trimmed and read as decimals, an unreadable value keeping its key
    with NULL. Keys are kept exactly as written.
    """
    raw = strict_json(json_text, "map<string,string>")
    kept = F.map_filter(raw, lambda k, v: v.isNotNull() & (v != F.lit("")))
    return F.transform_values(kept, lambda k, v: control_trim(v).try_cast(DECIMAL_TYPE))


def substitute_params(message: Column, params_json: Column) -> Column:
    """Replace each placeholder key of a JSON object by its value, keys in binary order.

    Replacement runs on the text produced so far, so a value that itself contains a later
    key is replaced again. NULL or malformed params leave the message unchanged, and a NULL
    value replaces with ``''``.
    """
    params = strict_json(params_json, "map<string,string>")
    keys = F.array_sort(F.map_keys(params))
    filled = F.aggregate(
        keys,
        message,
        lambda acc, k: F.replace(acc, k, F.coalesce(F.element_at(params, k), F.lit(""))),
    )
    return F.when(params.isNull(), message).otherwise(filled)
