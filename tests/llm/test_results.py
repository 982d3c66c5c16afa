"""Corpus operators against brute force, exact round trips and held-out accuracy, on small inputs."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sightline.llm import bpe, exact_dedup, jaccard, jobs, language, line_dedup, mixing, preferences, quality, suffixes, vectors

DOCS = "doc_id bigint, text string, source string"


def words(n, seed, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def tokenizer_file(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_strings_equal_counting():
    rng = random.Random(5)
    for _ in range(60):
        least, letters = rng.choice([8, 9, 20]), rng.choice([b"ab", b"abc\x00\xff", b"a"])
        texts = [bytes(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(rng.randint(1, 8))]
        texts = [t + rng.choice(texts) + t if rng.random() < 0.4 else t for t in texts]
        copies = np.array([rng.choice([1, 1, 2]) for _ in texts])
        seen = Counter()
        for t, n in zip(texts, copies):
            for i in range(len(t) - least + 1):
                seen[t[i : i + least]] += n
        for t, got in zip(texts, suffixes.repeated_strings(texts, copies, least)):
            assert got.tolist() == [seen[t[i : i + least]] > 1 for i in range(max(0, len(t) - least + 1))]


def test_remove_repeats_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "TASK_BYTES", 2000)  # so that crowded anchors are split
    shared = " ".join(words(90, 1))
    rows = [(i, " ".join(words(60, i + 10)) + shared[i:] + " ".join(words(40, i + 90))) for i in range(30)]
    rows += [(100, "ab" * 700), (101, None), (102, ""), (103, "é" * 300), (104, shared), (105, shared), (106, "-" * 399)]
    assert_repeats_removed(spark, rows)


def test_a_passage_held_twice_does_not_keep_its_anchor_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "TASK_BYTES", 4000)
    sizes, compared = [], suffixes._compared

    def measured(cells, least):
        sizes.extend(r.n for r in cells.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("n")).collect())
        return compared(cells, least)

    monkeypatch.setattr(suffixes, "_compared", measured)
    shared = " ".join(words(40, 1))
    rows = [(i, " ".join([*words(90, i + 10), shared, *words(90, i + 60)])) for i in range(30)]
    rows += [(50, f"{rows[0][1]} {shared} {shared} {rows[1][1]}"), (51, "ab" * 3000), (52, "-" * 5000 + shared)]
    assert_repeats_removed(spark, rows)
    assert max(sizes) <= 4000


def test_repeats_of_rows_without_an_id_of_their_own(spark):
    shared = " ".join(words(120, 1))
    texts = [f"{' '.join(words(30, i))}{'abcde'[i]} {shared} {i}" for i in range(5)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in zip([None, None, 7, 7, 8, 8], [*texts[:5], texts[4]])], DOCS)
    got = sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept).decode()) for r in suffixes.remove_repeats(docs).collect())
    want = [(i, len(t), t.replace(f" {shared} ", "")) for i, t in zip([0, 0, 7, 7], texts)] + [(8, len(texts[4]), "")] * 2
    assert got == sorted(want)


def assert_repeats_removed(spark, rows):
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], DOCS)
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    for row in suffixes.remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        want = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        assert (bytes(row.kept), row.n_removed, row.n_spans) == (want, len(text) - len(want), spans)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base = words(120, 3)
    texts = []
    for i in range(60):  # a family of near copies, some of them too far from the first
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng.randint(0, 14), rng.randrange(8), 3)) for _ in range(80)]
    texts += [None, "", " \n ", texts[0].upper(), texts[0]]
    rows = list(enumerate(texts))
    sets = {}
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    got = jaccard.near_duplicates(spark.createDataFrame([(i, t, "s") for i, t in rows], DOCS)).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), find(i)) for i in sorted(sets)]


def test_token_ids_equal_whole_texts(spark):
    from tokenizers import Tokenizer

    file = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "　", "́", "É", "Σ", "'s", "1", "<|endoftext|>", "<|endof", "text|>", "a", "bc", "...", "\U0001f600", "\x00", "한"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 3, 50, 3000]))) for _ in range(60)] + [None, "x" * 30000, " ".join(words(3000, 1))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    want = {i: plain.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.token_ids for r in bpe.encode(docs, file).collect()} == want
    for row in bpe.encoding_digests(docs, file).collect():
        ids = want[row.doc_id]
        decoded = plain.decode(ids, skip_special_tokens=False).encode()
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), hashlib.sha256(decoded).hexdigest())


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    table = rng.normal(size=(90, 6)).round(1)
    table[40:60] = table[0]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6)]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    values = np.floor(1024 * table).astype(int)
    want = []
    for q in range(0, 90, 10):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(90), -scores)) if i != q][:7]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    got = vectors.top_k(docs, docs.filter("vec_id % 10 = 0"), 7, at_once=4)
    assert sorted(map(tuple, got.collect())) == want


def test_exact_copies(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, None), (2, ""), (7, " "), (8, "a b")]
    got = {r.doc_id: r for r in exact_dedup.find_copies(spark.createDataFrame([(i, t, "s") for i, t in rows], DOCS)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        5: (3, 3, False), 3: (3, 3, True), 9: (3, 3, False), 4: (2, 2, False), 2: (2, 2, True), 7: (7, 1, True), 8: (8, 1, True)
    }
    assert got[5].text_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_repeated_line_runs(spark):
    long = " ".join(words(25, 1))
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc\ny"), (3, "a\nz"), (4, long), (5, f"p\n{long}\nq"), (6, None)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, t, "s") for i, t in rows], DOCS))
    assert {r.doc_id: r.text for r in got.collect()} == {1: "a\nb\nc\nd", 2: "x\n\ny", 3: "a\nz", 4: long, 5: "p\nq", 6: None}


def test_common_lines_go_even_alone(spark):
    rows = [(i, f"top {i}\nAll rights reserved.\nmiddle {i}\n{'yes' if i < 3 else i}\nend {i}") for i in range(6)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame([(*r, "s") for r in rows], DOCS)).collect()}
    assert got == {i: t if i == 0 else t.replace("All rights reserved.\n", "") for i, t in rows}


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(words(1 + i % 9, i)), f"s{i % 4}" if i % 4 else None) for i in range(800)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, DOCS)).collect()
    source = {i: s for i, _, s in rows}
    taken, target = defaultdict(int), {}
    for r in plan:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in plan))
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)


def test_training_order_does_not_depend_on_row_order(spark):
    tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(i, " ".join(words(1 + i % 9, i)), f"s{i % 3}") for i in range(90)], DOCS)
    want = [i for _, i in sorted((due, r.doc_id) for r in mixing.plan_mix(docs).collect() for due in r.positions)]
    mixed = corpus_pipeline.mix_sources(spark, docs, "").repartition(5, "doc_id")
    got = corpus_pipeline.encode(spark, mixed, "").select("position", "doc_id").collect()
    assert [r.doc_id for r in sorted(got)] == want and len({r.position for r in got}) == len(want)


def test_mix_uses_every_row_as_planned(spark):
    rows = [(None if i % 3 == 0 else i // 4, " ".join(words(10, i)), f"s{i % 2}") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    planned = Counter(r.taken // 10 for r in mixing.plan_mix(docs).collect())
    used = Counter(r.text for r in mixing.mix(docs).collect())
    assert sum(used.values()) == sum(n * rows_ for n, rows_ in planned.items())
    assert Counter(used[text] for _, text, _ in rows) == planned


def test_preferences_share_a_prompt(spark):
    # These turns are made up for the test.
    turns = "conv_id bigint, turn bigint, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?")]
    chosen = spark.createDataFrame(start + [(1, 3, "assistant", "because")], turns)
    rejected = spark.createDataFrame(start + [(1, 3, "assistant", "no"), (1, 4, "user", "oh")], turns)
    (row,) = preferences.preference_pairs(chosen, rejected).collect()
    assert row.n_shared_turns == 3 and row.prompt.count("<|end|>") == 3
    assert "because" in row.chosen and "hello" not in row.chosen
    assert [p.learn for p in row.rejected_parts] == [True, False]


def test_languages_of_held_out_documents(spark, data_dir):
    tokenizer_file("byte_bpe_multi_50k.tiktoken")
    root = f"{data_dir}/sf0.01"
    found = jobs.document_languages(spark, root).filter("held_out").join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = jobs.document_quality(spark, root).filter("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
