"""Column expressions built from Spark built-ins, so they stay in the JVM.

* feature-name normalisation (how configured names are matched to data);
* reading one numeric member of a JSON object, with JSON types respected;
* Python-style title-casing of category names (each run of letters capitalised).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blendwatch.sources.tables import FIXED_FEATURE_NAMES

# The one alias the engine knows: a squashed spelling of the key-account flag.
NAME_ALIASES = {"keyaccount": "key_account"}

# A decimal number as text: optional sign, digits with an optional point (or a
# leading point), optional exponent, surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_NUMERIC_VARIANT_TYPES = r"^((BIG|SMALL|TINY)?INT|DOUBLE|FLOAT|DECIMAL.*)$"


def normalise_name(c: Column) -> Column:
    """Strip surrounding white space, lower-case, then apply the alias table.
    Inner spaces stay and CamelCase is only lower-cased. Idempotent."""
    base = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    out = base
    for alias, target in NAME_ALIASES.items():
        out = F.when(base == F.lit(alias), F.lit(target)).otherwise(out)
    return out


def json_object_map(text: Column) -> Column:
    """Parse JSON text into a map of top-level members; NULL unless the text is
    a JSON object."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Read as the only member of an array, so that text after the object makes it invalid.
    members = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>", strict)
    return F.when(F.size(members) == 1, members[0])


def variant_number(v: Column) -> Column:
    """A JSON member as a double: numbers convert, booleans give 1/0, strings
    convert only when they read as a decimal number; NULL, arrays, objects and
    other strings give NULL.

    Each mention of the type or the member is worked out anew, so missing members and
    numbers, the most frequent ones, are told apart first."""
    t = F.call_function("schema_of_variant", v)
    as_bool = F.call_function("try_variant_get", v, F.lit("$"), F.lit("boolean"))
    as_double = F.call_function("try_variant_get", v, F.lit("$"), F.lit("double"))
    as_text = F.call_function("try_variant_get", v, F.lit("$"), F.lit("string"))
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(t.rlike(_NUMERIC_VARIANT_TYPES), as_double)
        .when(t == "BOOLEAN", F.when(as_bool, F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(
            (t == "STRING") & as_text.rlike(DECIMAL_TEXT),
            F.regexp_replace(as_text, r"^\s+|\s+$", "").try_cast("double"),
        )
    )


def json_member_number(json_map: Column, key: Column) -> Column:
    """Top-level member ``key`` (case-sensitive) of a parsed JSON object as a double."""
    return variant_number(F.try_element_at(json_map, key))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def feature_value(name: Column, json_map: Column) -> Column:
    """Raw value of feature ``name`` for the current row: one of the fixed
    columns when the name is a fixed column (never falling back to JSON when
    that column is NULL), else the JSON member of that exact name."""
    expr = json_member_number(json_map, name)
    for col_name in reversed(FIXED_FEATURE_NAMES):
        expr = F.when(name == F.lit(col_name), nan_to_null(F.col(col_name).cast("double"))).otherwise(expr)
    return expr


def title_runs(c: Column) -> Column:
    """Capitalise the first letter of every run of letters and lower-case the
    rest, as Python's ``str.title`` does: account_health -> Account_Health."""
    chars = F.split(c, "")
    return F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when(
                (i == 0) | ~F.call_function("substring", c, i, F.lit(1)).rlike(r"^\p{L}$"), F.upper(ch)
            ).otherwise(F.lower(ch)),
        ),
        "",
    )
