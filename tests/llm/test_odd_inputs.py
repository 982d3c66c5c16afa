"""Every corpus operator on empty tables, and on nulls, long texts, ties, repeated rows and clashing column names."""

import os

import pytest

from sightline.llm import bpe, exact_dedup, jaccard, language, line_dedup, mixing, quality, suffixes, vectors

COLUMNS = "doc_id bigint, text string, lang string, source string, size int, digest string, score string, rank string, owner string, pos int"
ROWS = [
    (1, None, None, None, 1, "x", "x", "x", "x", 1),
    (2, "", "en", "a", None, None, None, None, None, None),
    (3, "word " * 60000, "en", "a", 1, "x", "x", "x", "x", 1),
    (4, "one two three\nfour five six", "de", None, 1, "x", "x", "x", "x", 1),
    (4, "one two three\nfour five six", "de", None, 1, "x", "x", "x", "x", 1),
    (5, "one two three\nfour five six", None, "b", 1, "x", "x", "x", "x", 1),
]


def _languages(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return language.identify(docs, language.fit(docs, file))


def _quality(docs):
    return quality.score(docs, quality.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")), "chance")


def _tokens(docs):
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


OPERATORS = {
    "exact copies": exact_dedup.find_copies,
    "repeated bytes": suffixes.remove_repeats,
    "near duplicates": jaccard.near_duplicates,
    "repeated lines": line_dedup.drop_repeated_lines,
    "source mix": mixing.plan_mix,
    "languages": _languages,
    "quality": _quality,
    "tokens": _tokens,
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [[], ROWS], ids=["empty", "odd"])
def test_one_row_per_document(spark, name, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    found = OPERATORS[name](spark.createDataFrame(rows, COLUMNS)).select("doc_id").collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)


def test_search_in_an_empty_table(spark):
    nothing = spark.createDataFrame([], "vec_id bigint, embedding array<float>, score int, rank int")
    assert vectors.top_k(nothing, nothing).collect() == []
