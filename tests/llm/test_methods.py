"""Methods that results alone don't show: sorted merges, and tokenizers that can't be used in parts."""

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from sightline.llm import bpe, exact_dedup, line_dedup

DOCS = "doc_id bigint, text string, lang string, first string, copies int, run int, digest string"


def test_copies_are_found_by_merging_sorted_runs(spark):
    rng = random.Random(3)
    texts = [rng.choice(["same", "same", f"t {rng.randrange(60)}", " ", None]) for _ in range(900)]
    docs = spark.createDataFrame([(i, t, "en", "x", 1, 2, "y") for i, t in enumerate(texts)], DOCS).repartition(7)
    found = exact_dedup.find_copies(docs, fan_in=2)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    want = {(i, ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids}
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("vocabulary, splitter", [
    ({"a": 0, "b": 1, " ": 2}, None),
    ({"a": 0, "b": 1, "a b": 2}, pre_tokenizers.Whitespace()),
    ({"\u2581": 0, "a": 1, "b": 2}, pre_tokenizers.Metaspace()),
])
def test_tokenizers_that_see_spaces_are_refused(vocabulary, splitter):
    tokenizer = Tokenizer(models.BPE(vocabulary, []))
    if splitter:
        tokenizer.pre_tokenizer = splitter
    with pytest.raises(ValueError):
        bpe.check_cuts(tokenizer.to_str())


def test_runs_of_repeated_lines_are_whole(spark):
    rng = random.Random(5)
    passage = [f"shared {i}" for i in range(11)]
    texts = [[rng.choice("abcdefgh") for _ in range(rng.randrange(12))] for _ in range(40)]
    for i in (3, 9, 30):
        texts[i][1:1] = passage
    docs = spark.createDataFrame(list(enumerate("\n\n".join(t) for t in texts)), "doc_id long, text string")
    ranked = line_dedup._ranked(line_dedup.numbered_lines(docs), ["id"])
    for shortest in (1, 2, 3):
        earlier, want = set(), set()
        for i, lines in enumerate(texts):
            for at in range(len(lines) - shortest + 1):
                window = tuple(lines[at : at + shortest])
                if window in earlier:
                    want |= {(i, at + k) for k in range(shortest)}
                earlier.add(window)
        runs = line_dedup.repeated_runs(ranked, shortest).collect()
        assert {(r.doc_id, k) for r in runs for k in range(r.start, r.end)} == want
        for r in runs:
            copy = texts[r.first_doc][r.first_start : r.first_start + r.end - r.start]
            assert texts[r.doc_id][r.start : r.end] == copy and (r.first_doc, r.first_start) < (r.doc_id, r.start)
            assert not any(x != r and x.doc_id == r.doc_id and x.start <= r.start and r.end <= x.end for x in runs)
        assert {r.doc_id for r in runs if set(passage) <= set(texts[r.doc_id][r.start : r.end])} == {9, 30}
    assert line_dedup.repeated_runs(ranked.limit(0)).count() == 0
