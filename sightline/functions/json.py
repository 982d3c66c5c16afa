"""Column functions over JSON payload text.

Built-in Spark expressions do the work inside whole-stage code generation; only texts that Spark's
parser would round or refuse go through Arrow-batched Python steps. Payloads are kept as text at rest and parsed to `VARIANT` on demand. Callers must
run `sightline.session.configure` first so that repeated object keys parse, the last one winning.
"""

from __future__ import annotations

import decimal
import json as pyjson

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import members as M

# JSON kinds, named by the first character of a valid JSON text after leading whitespace.
KIND_BY_FIRST_CHAR = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}

_LEADING_CHAR = r"^[ \t\n\r]*(.)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_json(text: Column | str) -> Column:
    """True when `text` is exactly one JSON value (RFC 8259), surrounding whitespace allowed.

    Long texts that Spark's parser refuses are looked at again, as it limits nesting and the length of
    numbers. For many rows `with_validity` is faster.
    """
    plain = parses_whole(text)
    return plain | M.is_one_value_again(refused_long(text, plain))


def with_validity(rows: DataFrame, text: str, name: str = "valid") -> DataFrame:
    """Replace the column `text` by whether it is exactly one JSON value.

    Each text is parsed once, and only long ones that the parser refused go on to the second look.
    """
    rest = [c for c in rows.columns if c != text]
    parsed = rows.withColumn("_plain", parses_whole(text))
    narrow = parsed.select(*rest, "_plain", refused_long(text, F.col("_plain")).alias("_refused"))
    return narrow.select(*rest, (F.col("_plain") | M.is_one_value_again(F.col("_refused"))).alias(name))


def refused_long(text: Column | str, plain: Column) -> Column:
    """The text if it is long and wasn't parsed, else NULL."""
    return F.when((F.length(_col(text)) > M.LONG_TEXT) & ~plain, _col(text))


def parses_whole(text: Column | str) -> Column:
    """Whether Spark's parser finds exactly one JSON value in a text; false for NULL.

    The parser stops after the first complete value and ignores what follows. So the text is parsed as
    the first of two elements, `[text,true]`: the array ends where it should if it has these two. Only a
    text that itself has `true]` somewhere could fake that end, and such texts are parsed in two wrappings.
    """
    t = _col(text)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",true]")))
    two = lambda v: F.try_variant_get(v, "$[1]", "boolean") & F.try_variant_get(v, "$[2]", "variant").isNull()
    ends_well = F.exists(F.array(pair), two)  # a lambda's argument is worked out once, however often it is used
    ambiguous = t.contains("true") & t.rlike(r"true\s*\]")
    return F.coalesce(F.when(ambiguous, _parses_in_both(t)).otherwise(ends_well), F.lit(False))


def _parses_in_both(t: Column) -> Column:
    """Whether a text parses as an array element and as an object member: nothing that follows a first value
    can continue both."""
    as_element = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit(',"z":0}')))
    return as_element.isNotNull() & as_member.isNotNull()


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; NULL when it does not parse."""
    return F.try_parse_json(_col(text))


def kind(text: Column | str) -> Column:
    """The JSON kind of valid JSON text: object, array, string, number, boolean or null.

    It reads one character, so it costs nothing beyond a scan of leading whitespace. The text
    must already be known to be valid.
    """
    first = F.regexp_extract(_col(text), _LEADING_CHAR, 1)
    expr = F.when(first == F.lit("{"), F.lit("object"))
    for ch, name in KIND_BY_FIRST_CHAR.items():
        if ch != "{":
            expr = expr.when(first == F.lit(ch), F.lit(name))
    return F.when(_col(text).isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("number")))


def top_level(variant: Column) -> Column:
    """The top-level members of a JSON object as MAP<STRING, VARIANT>; NULL for non-objects."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def member(members: Column, key: Column | str) -> Column:
    """The top-level member `key` of a parsed object map, NULL when absent.

    Keys are literal and case-sensitive; a dot in a key is part of the name, not a path.
    """
    k = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(members, k)


def variant_type(value: Column) -> Column:
    """Spark's type name for a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return variant_type(value) == F.lit("STRING")


def is_json_integer(value: Column) -> Column:
    t = variant_type(value)
    return (t == F.lit("BIGINT")) | (t == F.lit("INT")) | (t == F.lit("SMALLINT")) | (t == F.lit("TINYINT")) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def string_value(value: Column) -> Column:
    """The text of a VARIANT that holds a JSON string, else NULL."""
    return F.when(is_json_string(value), F.try_variant_get(value, "$", "string"))


def integer_text(value: Column) -> Column:
    """Exact decimal digits of a VARIANT that holds a JSON integer, else NULL.

    Integers beyond 64 bits are kept as decimals, so values past 2^53 compare exactly.
    """
    return F.when(is_json_integer(value), F.try_variant_get(value, "$", "decimal(38,0)").cast("string"))


def integer_member(text: Column | str, key: str) -> Column:
    """The digits of a top-level member that is written as an integer of any length, else NULL."""
    t = _col(text)
    raw = M.raw_member(t, key)
    plain = integer_text(member(top_level(parse(t)), key))
    return F.when(M.is_respelled(t), F.when(raw.rlike("^-?[0-9]+$"), raw)).otherwise(plain)


def value_text(value: Column) -> Column:
    """A payload member rendered as report text.

    Strings give their unescaped text, numbers their digits, booleans `true` or `false`, JSON
    null gives NULL, and objects and arrays give their JSON text.
    """
    t = variant_type(value)
    nested = t.startswith("OBJECT") | t.startswith("ARRAY")
    return (
        F.when(value.isNull() | (t == F.lit("VOID")), F.lit(None).cast("string"))
        .when(nested, F.to_json(value))
        .otherwise(F.try_variant_get(value, "$", "string"))
    )


# Texts that may hold a number which the VARIANT parser keeps only as a double: exponent
# notation, or 38 or more digits. A match inside a string only sends the row to the exact path.
_INEXACT_NUMBER = r"[0-9][eE]|[0-9.]{38,}"

# Short escapes that Spark's JSON writer uses; other control characters become \uXXXX.
_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _quote(s: str) -> str:
    out = []
    for ch in s:
        if ch in _SHORT_ESCAPES:
            out.append(_SHORT_ESCAPES[ch])
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


# Beyond this decimal exponent a number is written in scientific form, so a text such as 1e999999
# does not expand into a million digits. Such numbers never occur on Spark's exact path.
_PLAIN_EXPONENT_LIMIT = 1000


def _number(d: decimal.Decimal) -> str:
    """Exact decimal digits in plain notation, trailing zeros dropped, as Spark writes decimals."""
    if d == 0:
        return "0"
    n = d.normalize(decimal.Context(prec=len(d.as_tuple().digits) + 1, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN))
    if abs(n.adjusted()) > _PLAIN_EXPONENT_LIMIT:
        return str(n)
    return format(n, "f")


def _dump(v) -> str:
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, decimal.Decimal):
        return _number(v)
    if isinstance(v, str):
        return _quote(v)
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    # Object keys in UTF-16 code unit order, the order Spark writes VARIANT objects in.
    keys = sorted(v, key=lambda k: k.encode("utf-16-be"))
    return "{" + ",".join(_quote(k) + ":" + _dump(v[k]) for k in keys) + "}"


def _refuse_constant(name: str):
    raise ValueError(name)


def canonical_text(text: str) -> str | None:
    """The canonical text of one JSON value with every number kept exact; None if invalid."""
    try:
        value = pyjson.loads(
            text, parse_float=decimal.Decimal, parse_int=decimal.Decimal, parse_constant=_refuse_constant, object_pairs_hook=dict
        )
        return _dump(value)
    except RecursionError:  # too deep to sort keys in: the text itself, without white space
        return M.without_space(text)
    except (ValueError, ArithmeticError):
        return None


def canonical_members_text(text: str) -> dict[str, str]:
    """The canonical text of each top-level member; empty for anything but an object."""
    return {k: canonical_text(v) for k, v in (M.raw_members(text) or {}).items()}


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _canonical_members_exact(texts: pd.Series) -> pd.Series:
    return pd.Series([canonical_members_text(t) if isinstance(t, str) else None for t in texts], dtype=object)


def canonical_members(text: Column | str) -> Column:
    """The top-level members of an object as canonical texts by name; an empty map for other values."""
    t = _col(text)
    exact = _needs_exact(t)
    plain = F.transform_values(top_level(parse(t)), lambda k, v: F.coalesce(F.to_json(v), F.lit("null")))
    nothing = F.create_map().cast("map<string,string>")
    return F.coalesce(F.when(exact, _canonical_members_exact(F.when(exact, t))).otherwise(plain), nothing)


def _needs_exact(text: Column) -> Column:
    """Whether a text may hold what the VARIANT parser rounds or refuses."""
    return text.rlike(_INEXACT_NUMBER) | ((F.length(text) > M.LONG_TEXT) & parse(text).isNull())


@F.pandas_udf(T.StringType())
def _canonical_exact(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: canonical_text(t) if isinstance(t, str) else None)


def member_tokens_text(text: str, skip: str) -> list[str] | None:
    """`key=<canonical value>` for each top-level member of an object except `skip` and `uid`,
    with numbers exact; None for anything but an object."""
    try:
        value = pyjson.loads(
            text, parse_float=decimal.Decimal, parse_int=decimal.Decimal, parse_constant=_refuse_constant, object_pairs_hook=dict
        )
        if not isinstance(value, dict):
            return None
        return [f"{k}={_dump(v)}" for k, v in value.items() if k != skip and k != "uid"]
    except (ValueError, RecursionError, ArithmeticError):
        return None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _member_tokens_exact(texts: pd.Series, skips: pd.Series) -> pd.Series:
    return pd.Series(
        [member_tokens_text(t, s if isinstance(s, str) else "") if isinstance(t, str) else None for t, s in zip(texts, skips)],
        dtype=object,
    )


def member_tokens(text: Column | str, skip: Column) -> Column:
    """Member tokens of an object payload: `key=<canonical value>` per top-level member except
    the key named by `skip` and `uid`, canonical as in `canonical`; NULL for non-objects."""
    t = _col(text)
    skip_key = F.coalesce(skip, F.lit(""))
    kept = F.map_filter(top_level(parse(t)), lambda k, v: (k != skip_key) & (k != F.lit("uid")))
    fast = F.array_distinct(F.transform(F.map_entries(kept), lambda e: F.concat(e["key"], F.lit("="), F.to_json(e["value"]))))
    inexact = t.rlike(_INEXACT_NUMBER)
    return F.when(inexact, _member_tokens_exact(F.when(inexact, t), skip_key)).otherwise(fast)


def canonical(text: Column | str) -> Column:
    """A canonical text of a JSON value: keys sorted, escapes resolved, last duplicate key kept,
    numbers by exact decimal value. Two payloads get equal canonical texts exactly when they hold
    the same JSON value; strings keep their code points, so NFC and NFD forms stay different.

    Spark's VARIANT keeps numbers in exponent notation or with 38 or more digits as doubles,
    which would make 1e0 differ from 1 and round long numbers. Only texts that may hold such a
    number go through an Arrow-batched Python step that writes the same canonical form with exact
    decimals; every other row stays in Spark's own parser. The UDF receives NULL for those rows.
    """
    t = _col(text)
    inexact = _needs_exact(t)
    return F.when(inexact, _canonical_exact(F.when(inexact, t))).otherwise(F.to_json(parse(t)))
