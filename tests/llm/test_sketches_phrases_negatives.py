"""Sketched near-duplicates, collocations and hard negatives against brute force on small inputs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sightline.llm import hard_negatives, hyperminhash, mixing, phrases

DOCS = "doc_id bigint, text string, lang string, source string, size int, n int, bucket string, language string, values int"


def docs(spark, rows):
    return spark.createDataFrame([(*r, "s", 1, 1, "x", "x", 1) for r in rows], DOCS)


def groups(sets, share):
    """The smallest id that each id reaches over pairs whose sets are similar enough."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= share * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in sets}


def test_sketched_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t ", "one", "ONE", "one two three four five"]
    for family in range(6):  # near copies at all distances from their first text, small and large
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([10, 12, 40, 150, 2500]))]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(1000)}"
            texts += [" ".join(copy)] * rng.choice([1, 1, 2])
    sets = {}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    got = hyperminhash.near_duplicates(docs(spark, [(i, t, "en") for i, t in enumerate(texts)])).collect()
    want = groups(sets, 85)
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), want[i]) for i in sorted(sets)]


def test_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for size, common in ((20, 18), (3000, 2700)):
        x, y = shared[:common], shared[common : 2 * size - common] if size < 100 else rng.integers(0, 2**63, 600).astype(np.uint64)
        half = (size - common)
        pair = [np.append(x, y[:half]), np.append(x, y[half : 2 * half])]
        copies = hyperminhash.multiplicity(np.array([size, size]))
        a, b = hyperminhash.registers(pair, copies)
        found = hyperminhash.similarity(a[None], b[None], np.array([size]), np.array([size]))[0]
        assert found == pytest.approx(common / (2 * size - common), abs=0.13)


def best_phrases(rows, least, best):
    """Collocations by their definition, from counts of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            for k in range(1, 6):
                counts[lang].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p for p, a in f.items() if a >= least and len(p) > 1}
        inner = lambda p: {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
        covered = {q for p in frequent for q in inner(p) if f[p] >= f[q]}
        rated = []
        for p in frequent - covered:
            cuts = [(1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            rated.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rated)[:best], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("held", [1 << 20, 300])
def test_collocations_equal_counting(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "BURST", held // 8)
    rng = random.Random(3)
    parts = ["new york city", "New York", "über", "a a a", "of the", "\t", ". ", ", ", "\n", "the", "x", "日本 語", "\x1f"]
    rows = [(" ".join(rng.choices(parts, k=rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("  ", "fr"), ("word " * 30000, "fr")]
    got = phrases.collocations(docs(spark, [(i % 50, *r) for i, r in enumerate(rows)]), least=12, best=40)
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, 12, 40)


@pytest.mark.parametrize("leaf", [256, 8])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 6))
    table = centres[rng.integers(0, 5, 260)] + 0.2 * rng.normal(size=(260, 6))
    table[40:130] = table[0]  # one very common vector
    labels = rng.integers(0, 4, 260)
    rows = [(i, v.tolist(), int(l), "x") for i, (v, l) in enumerate(zip(table, labels))]
    odd = [(300, None, 1, "x"), (301, [1.0, None], 1, "x"), (302, [float("nan")] * 6, 1, "x"), (303, [1.0] * 6, None, "x")]
    given = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, score string")
    values = np.floor(256 * table).astype(int)
    want = []
    for a in range(0, 260, 10):
        scores = values @ values[a]
        order = [int(i) for i in np.lexsort((np.arange(260), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want += [(a, p, n + 1, i, int(scores[p]), int(scores[i])) for n, i in enumerate(fits[:5])]
    # Tasks import the module anew, so the search itself is called here with small leaves.
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf)
    own = np.arange(0, 260, 10)
    free = np.full(len(own), hard_negatives.LOWEST), np.full(len(own), hard_negatives.HIGHEST)
    found = hard_negatives.Search(np.arange(260), labels, values, own, labels[own], values[own], *free, 5, True)
    assert {(a, p) for a, p, *_ in want} <= {(a, p) for a, row in zip(own.tolist(), found.found.tolist()) for p in row}
    assert sorted(map(tuple, hard_negatives.hard_negatives(given, given.filter("vec_id % 10 = 0")).collect())) == sorted(want)


def test_empty_tables(spark):
    assert hyperminhash.near_duplicates(docs(spark, [])).collect() == []
    assert phrases.collocations(docs(spark, [])).collect() == []
    nothing = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(nothing, nothing).collect() == []


def test_mix_does_not_depend_on_the_number_of_partitions(spark):
    rows = docs(spark, [(i, "word " * (1 + i % 9), None) for i in range(400)])
    plans = []
    for n in ("8", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        plans.append(sorted(map(tuple, mixing.plan_mix(rows).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert plans[0] == plans[1]
