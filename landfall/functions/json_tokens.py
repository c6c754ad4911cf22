"""Type-preserving string encoding of JSON values.

`from_json` can return any value as text, but that makes the string "0" indistinguishable from the
number 0, and some load rules depend on the difference. `mark_quotes` therefore inserts a space
after every quote before parsing. After a closing quote it is insignificant whitespace; after an
opening quote it becomes the first character of the string. Each value then parses to a *token*:

    null -> NULL      "0" -> ' 0'      0 -> '0'      1.10 -> '1.1'      [1, 2] -> '[1,2]'

A token's first character identifies its type (`json_type`), and `text` removes the added spaces.
Keys are strings, so they are tokens too (`of_string`). Spark's variant type also preserves types,
but it rejects duplicate keys, sorts keys and formats numbers differently.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as empty, besides null and "". Their text and token forms are identical.
EMPTY_VALUES = ("0", "0.0", "-0.0", "false", "[]", "{}")

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LONG_DOUBLE = r"\d\.\d{12,}E-?\d+"
_SURROGATE_PAIR = r"\\uD[89AB]\w\w\\uD[C-F]\w\w"


def mark_quotes(json_text: Column) -> Column:
    """Insert a space after every quote. Invalid UTF-8 stays invalid."""
    # Normalize Unicode-escaped quotes so that they are marked too.
    escaped_quotes = F.regexp_replace(
        json_text, r"(?<!\\)((?:\\\\)*+)\\u0022", r'$1\\"'
    )
    has_unicode_quotes = json_text.contains("\\u0022") & F.is_valid_utf8(json_text)
    normalized = F.when(has_unicode_quotes, escaped_quotes).otherwise(json_text)
    return F.replace(normalized, F.lit('"'), F.lit('" '))


def of_string(content: str) -> str:
    return " " + content.replace('"', '" ')


def text(token: Column) -> Column:
    """Decode a token to its string content, or to compact JSON for other types. Null stays null."""
    quote = F.lit('"')
    unmarked = F.replace(F.concat(quote, token), F.lit('" '), quote)
    return F.substr(unmarked.cast("binary"), F.lit(2)).cast("string")


def may_need_normalization(texts: Column) -> Column:
    """Cheaply check if `exact_text` could differ from `text`. Also works on concatenated texts."""
    return texts.contains("\\uD") | (
        texts.contains("E") & texts.rlike(r"E(?<=\d{12}E)")
    )


def exact_text(token: Column) -> Column:
    """Decode a token like `text`, correcting two JVM serialization quirks at extra cost.

    The JVM formats some doubles with more digits than needed, and inside objects and arrays it
    writes characters outside the Basic Multilingual Plane as escaped surrogate pairs.
    """
    with_short_doubles = _replace_matches(
        text(token), _LONG_DOUBLE, _STRING, _shortest_double
    )
    normalized = _replace_matches(
        with_short_doubles, _SURROGATE_PAIR, r"\\.", _decode_surrogate_pair
    )
    return F.when(token.startswith(" "), text(token)).otherwise(normalized)


def json_type(token: Column) -> Column:
    """Return the token's JSON type: null, string, object, array, boolean or number."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(" "), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_empty(token: Column) -> Column:
    """Return true for null, "", any zero, false, [] and {}, but not for strings such as "0"."""
    return token.isNull() | token.isin(of_string(""), *EMPTY_VALUES)


def is_type_ambiguous(value_text: Column) -> Column:
    """Check whether a value's plain text could represent either a string or another JSON type."""
    return value_text.rlike(r"\A(?:[\[{]|(?:true|false|-?\d+(?:\.[-\dE]+)?)\z)")


def same_value(left: Column, right: Column) -> Column:
    """Compare tokens by type and value: 1 equals 1.0 but not "1", and null equals only null."""
    either_has_fraction = left.contains(".") | right.contains(".")
    return (
        F.when(left.eqNullSafe(right), True)
        .when(left.startswith(" ") | right.startswith(" "), False)
        .when(left.rlike(r"\A[\[{]"), _canonical(left) == _canonical(right))
        .otherwise(
            either_has_fraction & (left.try_cast("double") == right.try_cast("double"))
        )
        .eqNullSafe(True)
    )


def _canonical(token: Column) -> Column:
    return F.to_json(F.try_parse_json(token))


def _replace_matches(
    value: Column, pattern: str, skip_pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Apply `replace` to each `pattern` match that does not start inside a `skip_pattern` match."""
    parts = F.regexp_extract_all(value, F.lit(f"(?s){pattern}|{skip_pattern}|."), 0)
    replaced_parts = F.transform(
        parts,
        lambda part: F.when(part.rlike(rf"\A{pattern}"), replace(part)).otherwise(part),
    )
    return F.array_join(replaced_parts, "")


def _shortest_double(printed: Column) -> Column:
    value = printed.cast("double")
    formats = F.lit([f"%.{decimals}E" for decimals in range(1, 17)])
    candidates = F.transform(formats, lambda fmt: F.printf(fmt, value))
    shortest = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
    return F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")


def _decode_surrogate_pair(escapes: Column) -> Column:
    return F.decode(F.unhex(F.replace(escapes, F.lit("\\u"))), "UTF-16BE")
