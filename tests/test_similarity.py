"""Near-duplicate entity pairs, checked against a brute-force Jaccard over all pairs."""

import itertools
import json

from sightline.operators import similarity as S
from tests.builders import datasets

LIFE = "dataset STRING, entity_id STRING, json_data STRING"


def _tokens(text, key_field):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return set()
    if not isinstance(value, dict):
        return set()
    return {f"{k}={json.dumps(v, sort_keys=True, separators=(',', ':'), ensure_ascii=False)}" for k, v in value.items() if k not in (key_field, "uid")}


def _brute_force(rows, key_fields):
    out = {}
    by_ds = {}
    for ds, ent, text in rows:
        t = _tokens(text, key_fields.get(ds))
        if t:
            by_ds.setdefault(ds, {})[ent] = t
    for ds, ents in by_ds.items():
        for a, b in itertools.combinations(sorted(ents), 2):
            ta, tb = ents[a], ents[b]
            out[(ds, a, b)] = len(ta & tb) / len(ta | tb)
    return out


def test_pairs_match_brute_force(spark):
    base = {"name": "Acme", "status": "active", "city": "Belograd", "zip": "775444", "phone": "1", "region": "north",
            "category": "a", "house": 7, "street": "Beregovaya", "owner": "Ivanova"}
    rows = []
    # Three entities with the same payload, written with other key order: similarity 1.
    for i, ent in enumerate(["d1", "d2", "d3"]):
        items = list(base.items())
        rows.append(("reg", ent, json.dumps(dict(items[i:] + items[:i]), ensure_ascii=False)))
    # One member changed: 9 shared of 11 distinct tokens.
    rows.append(("reg", "n1", json.dumps({**base, "phone": "2"})))
    # The register key and uid are not compared.
    rows.append(("reg", "k1", json.dumps({**base, "reg_no": "X-1", "uid": 12345678901234567890})))
    # Far from the rest, and payloads without tokens.
    rows.append(("reg", "f1", json.dumps({"name": "Other", "status": "closed"})))
    rows += [("reg", "x1", "[1, 2]"), ("reg", "x2", "null"), ("reg", "x3", None), ("reg", "x4", "{}"), ("reg", "x5", "{bad")]
    # Another register: the same payload there never pairs across registers.
    rows.append(("other", "o1", json.dumps(base)))
    rows.append(("other", "o2", json.dumps({**base, "name": "Acme", "name2": "dup"})))
    # A repeated key: the last value counts.
    rows.append(("other", "o3", '{"name":"Zed","name":"Acme","status":"active","city":"Belograd","zip":"775444","phone":"1",'
                                '"region":"north","category":"a","house":7,"street":"Beregovaya","owner":"Ivanova"}'))
    life = spark.createDataFrame(rows, LIFE)
    regs = datasets(spark, [("reg", "R", "UTC", "reg_no", True, 100), ("other", "O", "UTC", None, True, 100)])
    got = {(r.dataset, r.entity_a, r.entity_b): r.similarity for r in S.similar_pairs(S.tokens(life, regs)).collect()}
    want = _brute_force([(d, e, t) for d, e, t in rows if e != "o3"] + [("other", "o3", json.dumps(base))], {"reg": "reg_no"})
    for key, sim in got.items():
        assert key[1] < key[2]
        assert abs(sim - want[key]) < 1e-12 and sim >= 0.7
    assert {k for k, v in want.items() if v >= 0.8} <= set(got)
    assert got[("reg", "d1", "d2")] == 1.0 and got[("reg", "d1", "k1")] == 1.0 and ("reg", "d1", "f1") not in got
    assert not any(k[0] == "reg" and k[2].startswith("o") for k in got)


def test_numbers_in_tokens_compare_by_value(spark):
    rows = [("reg", "a", '{"n":1e2,"s":"x","t":2.50}'), ("reg", "b", '{"n":100,"s":"x","t":2.5}'), ("reg", "c", '{"n":1e1,"s":"x","t":2.5}')]
    life = spark.createDataFrame(rows, LIFE)
    regs = datasets(spark, [("reg", "R", "UTC", None, True, 100)])
    toks = {r.entity_id: sorted(r.tokens) for r in S.tokens(life, regs).collect()}
    assert toks["a"] == toks["b"] == ["n=100", "s=\"x\"", "t=2.5"]
    got = {(r.entity_a, r.entity_b): r.similarity for r in S.similar_pairs(S.tokens(life, regs), threshold=0.5).collect()}
    assert got[("a", "b")] == 1.0
    # Banding finds pairs of similarity 0.5 only now and then; when found, the value is exact.
    assert ("a", "c") not in got or abs(got[("a", "c")] - 0.5) < 1e-12
