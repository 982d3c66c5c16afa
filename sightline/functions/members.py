"""Top-level members of JSON objects in the very spelling of their text, at any length and depth.

Spark's parser reads numbers by value, so `1.50` becomes `1.5` and `1e2` becomes `100.0`, and it
refuses numbers of over 1,000 digits and nesting beyond 1,000 levels. The functions here scan the
text instead. They run in Arrow batches, and only on texts that Spark's parser would alter or refuse.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = " \t\n\r"
_STRING = r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TOKEN = re.compile(rf"[ \t\n\r]*(?:({_STRING})|({_NUMBER}|true|false|null)|([\[\]{{}},:]))")

# Numbers that Spark's parser doesn't give back as written: with an exponent, 38 or more digits, zeros
# at the end of a fraction, or a negative zero, which no digit or letter precedes, unlike the hyphens of
# dates. A match inside a string only costs time.
_RESPELLED = r"[0-9][eE]|[0-9.]{38,}|\.[0-9]*0(?![0-9])|(?:^|[:,\[\s])-0"

LONG_TEXT = 1000  # characters; shorter texts hold nothing that is too long or too deep for Spark


def is_one_value(text: str) -> bool:
    """Whether a text is exactly one JSON value, white space around it allowed."""
    at, inside, expected = 0, [], "value"
    end = len(text.rstrip(_SPACE))
    while at < end:
        token = _TOKEN.match(text, at)
        if not token:
            return False
        at, mark = token.end(), token[3]
        scalar = mark is None
        if expected in ("value", "value or end") and (scalar or mark in "[{"):
            if not scalar:
                inside.append(mark)
                expected = "value or end" if mark == "[" else "key or end"
                continue
        elif expected in ("key", "key or end") and token[1]:
            expected = "colon"
            continue
        elif expected == "colon" and mark == ":":
            expected = "value"
            continue
        elif expected == "next" and mark == "," and inside:
            expected = "value" if inside[-1] == "[" else "key"
            continue
        elif inside and (mark, inside[-1]) in (("]", "["), ("}", "{")) and expected in ("next", "value or end", "key or end"):
            inside.pop()
        else:
            return False
        expected = "next"
    return expected == "next" and not inside


def raw_members(text: str) -> dict[str, str] | None:
    """Each top-level member of an object as it is written, the last one of equal names; None for other values.

    Texts that aren't JSON give None too: Spark may call this on rows before a filter drops them.
    """
    if not is_one_value(text):
        return None
    found, depth, key, start = {}, 0, None, 0
    for token in _TOKEN.finditer(text):
        mark = token[3]
        if mark is None:
            if depth == 0:
                return None
        elif mark in "[{":
            depth += 1
            if depth == 1:
                if mark == "[":
                    return None
                start = token.end()
        elif mark == ":" and depth == 1:
            key, start = json.loads(text[start : token.start(3)]), token.end()
        elif depth == 1 and mark in ",}":
            if key is not None:
                found[key] = text[start : token.start(3)].strip(_SPACE)
            key, start = None, token.end()
        if mark is not None and mark in "]}":
            depth -= 1
    return found


def without_space(text: str) -> str:
    """A JSON text without white space between its parts."""
    return "".join(token[1] or token[2] or token[3] for token in _TOKEN.finditer(text))


def member_text(raw: str) -> str | None:
    """A member as report text: strings unescaped, null as None, everything else as written."""
    if raw.startswith('"'):
        return json.loads(raw)
    return None if raw == "null" else raw


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _member_texts(texts: pd.Series) -> pd.Series:
    def read(text):
        members = raw_members(text) if isinstance(text, str) else None
        return None if members is None else {k: member_text(v) for k, v in members.items()}

    return pd.Series([read(t) for t in texts], dtype=object)


@F.pandas_udf(T.BooleanType())
def _is_one_value(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: isinstance(t, str) and is_one_value(t)).astype(bool)


@F.pandas_udf(T.StringType())
def _raw_member(texts: pd.Series, keys: pd.Series) -> pd.Series:
    read = lambda text, key: (raw_members(text) or {}).get(key) if isinstance(text, str) else None
    return pd.Series([read(t, k) for t, k in zip(texts, keys)], dtype=object)


def is_respelled(text: Column) -> Column:
    """Whether Spark's parser may give a number of this text otherwise than written, or refuse the text."""
    return F.coalesce(text.rlike(_RESPELLED) | (F.length(text) > LONG_TEXT), F.lit(False))


def respelled_members(text: Column) -> Column:
    """The members of an object as report text, for payloads that Spark's parser would alter; else NULL."""
    return _member_texts(F.when(is_respelled(text), text))


def raw_member(text: Column, key: str) -> Column:
    """One member of an object as it is written, for payloads that Spark's parser would alter; else NULL."""
    return _raw_member(F.when(is_respelled(text), text), F.lit(key))


def is_one_value_again(refused: Column) -> Column:
    """Whether a text that Spark's parser refused is one JSON value after all; false for NULL."""
    return F.when(refused.isNotNull(), _is_one_value(refused)).otherwise(False)
