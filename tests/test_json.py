"""Strict JSON validation, kinds, canonical equality and member extraction."""

from pyspark.sql import functions as F

from sightline.functions import json as J
from sightline.functions.members import is_one_value
from sightline.operators.entities import derive_keys

VALID = ['{"a":1}', " 3 ", '"s"', "null", "true", "[1]", '{"a":1,"a":2}', "\t{}\n", '{"x":"\\u00e9"}', "-0", "1.50"]
# Made-up malformed texts for the test: trailing junk, quotes, NaN, truncation, commas.
INVALID = ['{"a":1} x', '{"a":1}]', '{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}', "{a:1}", '{"a":1', "01", "", "  ",
           "[1,]", '{"a":1,}', '{"a":1}}', "1,0] j", "NaN", None]


def test_strict_validity(spark):
    rows = [(t, True) for t in VALID] + [(t, False) for t in INVALID]
    df = spark.createDataFrame(rows, "t string, expect boolean")
    got = df.select("t", "expect", J.is_strict_json("t").alias("v")).collect()
    wrong = [(r.t, r.expect) for r in got if r.v != r.expect]
    assert wrong == []


def test_validity_of_texts_that_could_end_the_wrapping(spark):
    # Made-up texts for the test: pieces that close or continue an array, and what Spark's parser refuses.
    bits = ["1", "true", "[1,true]", '{"a":[true ]}', '"x true]"', '"\\u0074rue]"', "true]", "", "{", "0]", "null"]
    texts = [a + sep + b for a in bits for b in bits for sep in ("", ",", " ", ',"a":', "],[", ",true,")]
    texts += ["[" * 1500 + "]" * 1500, "[" * 1500 + "]" * 1499, "1" * 1500, "1" * 1500 + ",true]"]
    rows = spark.createDataFrame([(t, is_one_value(t)) for t in texts] + [(None, False)], "t string, expect boolean")
    assert rows.filter(J.is_strict_json("t") != F.col("expect")).collect() == []
    assert J.with_validity(rows.withColumn("text", F.col("t")), "text").filter("valid IS DISTINCT FROM expect").collect() == []


def test_a_payload_is_parsed_once(spark):
    rows = spark.createDataFrame([("reg", "h", '{"k":"A"}')], "dataset string, hash string, json_data string")
    fields = spark.createDataFrame([("reg", "k")], "dataset string, key_field string")
    keys = derive_keys(rows, fields)
    assert [tuple(r) for r in keys.collect()] == [("reg", "h", "A")]
    assert keys._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_kind(spark):
    df = spark.createDataFrame([(t,) for t in ['{"a":1}', " [1]", '"s"', "1.5", "false", " null"]], "t string")
    assert [r.k for r in df.select(J.kind("t").alias("k")).collect()] == ["object", "array", "string", "number", "boolean", "null"]


def test_canonical_equality(spark):
    pairs = [
        ('{"a":1,"b":2}', '{ "b" : 2, "a" : 1 }', True),
        ('{"x":"\\u00e9"}', '{"x":"é"}', True),
        ('{"a":1,"a":2}', '{"a":2}', True),
        ("1.0", "1", True),
        ("9007199254740993", "9007199254740992", False),
        ('"é"', '"é"', False),
        ('[1,2]', '[2,1]', False),
        # Exponent notation and long numbers compare by exact decimal value.
        ("1e0", "1", True),
        ('{"n":1E2,"m":[2.50]}', '{"m":[2.5],"n":100}', True),
        ("0.1e-3", "0.0001", True),
        ("-0e5", "0", True),
        ("123456789012345678901234567890123456789", "123456789012345678901234567890123456788", False),
        ("1.2345678901234567890123456789012345678901e5", "123456.78901234567890123456789012345678901", True),
        ("1.2345678901234567890123456789012345678901e5", "123456.789012345678901234567890123456789", False),
        ("1e400", '"Infinity"', False),
        ('{"t":"e5 1e0"}', '{"t":"e5 1e0"}', True),
        ('{"\\ud83d\\ude00":1,"\\uffff":2,"k\\n":3}', '{"k\\n":3,"\\uffff":2,"\\ud83d\\ude00":1e0}', True),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    got = df.select("a", "b", "same", (J.canonical("a") == J.canonical("b")).alias("eq")).collect()
    assert [(r.a, r.b) for r in got if r.same != r.eq] == []


def test_value_text_shapes(spark):
    payloads = ['{"a.b":7,"a":true}', '{"a":{"z":1, "b":2}}', '{"a":null}', '{"a":1,"a":2}', '{"a":9007199254740993}', "null", "[1]", "3", None]
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    m = J.top_level(J.parse("p"))
    got = [tuple(r) for r in df.select(J.value_text(J.member(m, "a")), J.value_text(J.member(m, "a.b"))).collect()]
    assert got == [
        ("true", "7"), ('{"b":2,"z":1}', None), (None, None), ("2", None), ("9007199254740993", None),
        (None, None), (None, None), (None, None), (None, None),
    ]


def test_integer_and_string_members(spark):
    df = spark.createDataFrame([('{"uid":12345678901234567890,"s":"x","n":1.5}',)], "p string")
    m = J.top_level(J.parse("p"))
    r = df.select(J.integer_text(J.member(m, "uid")).alias("u"), J.string_value(J.member(m, "s")).alias("s"),
                  J.string_value(J.member(m, "n")).alias("n"), J.integer_text(J.member(m, "n")).alias("ni")).first()
    assert (r.u, r.s, r.n, r.ni) == ("12345678901234567890", "x", None, None)


def test_content_hash(spark):
    from sightline.operators.ingest import content_hash

    h = spark.createDataFrame([('{"a":1,"b":2}',)], "t string").select(content_hash("t")).first()[0]
    assert h == "43258cff783fe7036d8a43033f830adfc60ec037382473548ac742b888292777"
    assert spark.range(1).select(content_hash(F.lit(None).cast("string"))).first()[0] is None
