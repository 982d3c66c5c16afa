"""Caller code as column functions, run in Arrow batches on the executors."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_function(fn: Callable[[str], str | None]) -> Callable[[Column | str], Column]:
    """A function from text to text as a column function; NULL stays NULL without a call.

    It counts as non-deterministic, so that Spark doesn't repeat calls to move a filter past them.
    """

    @F.pandas_udf("string")
    def call(texts: pd.Series) -> pd.Series:
        return pd.Series([fn(t) if isinstance(t, str) else None for t in texts], dtype=object)

    return call.asNondeterministic()


def payload_dict(text: str | None) -> dict | None:
    """A payload for callers: an object as a dict, JSON null as an empty one, anything else as None."""
    try:
        value = json.loads(text) if isinstance(text, str) else 0
    except (ValueError, RecursionError):
        return None
    return {} if value is None else value if isinstance(value, dict) else None


def payload_functions(
    keep: Callable[[dict], bool] | None, cells: Mapping[str, Callable[[dict], Any]]
) -> Callable[[Column | str], Column]:
    """A row filter and any number of cell functions as one column function, so a payload is parsed once.

    Gives a struct of `keep` and an array `cells` in the order of the mapping. Payloads that are no
    objects are kept with empty cells, and no caller code sees them.
    """
    functions = list(cells.values())

    def texts_of(payload: dict) -> list[str | None]:
        values = [fn(payload) for fn in functions]
        return [v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False) for v in values]

    @F.pandas_udf("keep boolean, cells array<string>")
    def call(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for payload in map(payload_dict, texts):
            if payload is None:
                rows.append((True, [None] * len(functions)))
            elif keep is None or keep(payload):
                rows.append((True, texts_of(payload)))
            else:
                rows.append((False, None))
        return pd.DataFrame(rows, columns=["keep", "cells"])

    return call.asNondeterministic()
