"""Near-duplicate entities: pairs whose current payloads share most of their members.

An object payload becomes a set of tokens, one per top-level member except the register key and
`uid`: the member name with the canonical JSON of its value. Two entities of one dataset are
compared by the Jaccard index of their token sets.

Candidates come from MinHash locality-sensitive hashing (Broder 1997; banding as in Leskovec,
Rajaraman and Ullman, "Mining of Massive Datasets", ch. 3): each entity gets BANDS x ROWS min-hash
values computed with built-in array functions, each band of ROWS values is hashed to a bucket
key, and entities sharing a bucket in some band become candidate pairs through an equi-join on
(dataset, band, bucket). With 24 bands of 8 rows a pair of similarity 0.8 becomes a candidate
with probability 1 - (1 - 0.8^8)^24 = 0.988, while a pair of similarity 0.3 does so with
probability 0.0016, so the candidate volume stays close to the number of truly similar pairs.
Every candidate's exact Jaccard index is then computed from the two token arrays, and only pairs
at or above the threshold are kept, so every returned similarity is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import json as J
from sightline.session import checkpoint_dir, configure_for

BANDS = 24
ROWS = 8


def tokens(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """(dataset, entity_id, tokens) for object payloads with at least one token."""
    configure_for(rows)
    toks = J.member_tokens("json_data", F.col("key_field"))
    return (
        rows.join(datasets.select("dataset", "key_field"), "dataset", "left")
        .select("dataset", "entity_id", toks.alias("tokens"))
        .filter(F.col("tokens").isNotNull() & (F.size("tokens") > 0))
    )


def signatures(toks: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per (dataset, entity_id, band) with the band's bucket key."""
    hashed = F.transform("tokens", lambda t: F.xxhash64(t))
    sig = F.transform(F.sequence(F.lit(0), F.lit(bands * rows - 1)), lambda i: F.array_min(F.transform(hashed, lambda h: F.xxhash64(h, i))))
    with_sig = toks.select("dataset", "entity_id", sig.alias("_sig"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("_sig", b * rows + 1, rows)))
    return with_sig.select("dataset", "entity_id", F.posexplode(keys).alias("band", "bucket"))


def _set_pairs(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Pairs of distinct token sets of a dataset with exact Jaccard similarity >= threshold."""
    sig = signatures(sets.withColumnRenamed("set_id", "entity_id"), bands, rows)
    a = sig.select("dataset", "band", "bucket", F.col("entity_id").alias("set_a"))
    b = sig.select("dataset", "band", "bucket", F.col("entity_id").alias("set_b"))
    cands = a.join(b, ["dataset", "band", "bucket"]).filter(F.col("set_a") < F.col("set_b")).select("dataset", "set_a", "set_b").distinct()
    ta = sets.select("dataset", F.col("set_id").alias("set_a"), F.col("tokens").alias("ta"))
    tb = sets.select("dataset", F.col("set_id").alias("set_b"), F.col("tokens").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    return (
        cands.join(ta, ["dataset", "set_a"])
        .join(tb, ["dataset", "set_b"])
        .select("dataset", "set_a", "set_b", (inter.cast("double") / union).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def similar_pairs(toks: DataFrame, threshold: float = 0.7, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs of distinct entities of a dataset with exact Jaccard similarity >= threshold.

    Entities with identical token sets are grouped first, so the banding runs over distinct sets
    only and a large group of identical payloads does not fill one bucket. Pairs inside such a
    group have similarity 1 and are all part of the answer. The keyed tokens and the distinct
    sets are checkpointed, so the lifecycle behind them is computed once although both sides of
    the joins read them.
    """
    checkpoint_dir(toks.sparkSession)
    canon = F.array_sort("tokens")
    keyed = toks.select("dataset", "entity_id", canon.alias("tokens"), F.sha2(F.to_json(canon), 256).alias("set_id")).checkpoint()
    sets = keyed.groupBy("dataset", "set_id").agg(F.first("tokens").alias("tokens")).checkpoint()
    members = keyed.select("dataset", "set_id", "entity_id")
    ma = members.select("dataset", F.col("set_id").alias("set_a"), F.col("entity_id").alias("e1"))
    mb = members.select("dataset", F.col("set_id").alias("set_b"), F.col("entity_id").alias("e2"))
    across = (
        _set_pairs(sets, threshold, bands, rows)
        .join(ma, ["dataset", "set_a"])
        .join(mb, ["dataset", "set_b"])
        .select("dataset", F.least("e1", "e2").alias("entity_a"), F.greatest("e1", "e2").alias("entity_b"), "similarity")
    )
    within = (
        ma.join(mb, (ma["dataset"] == mb["dataset"]) & (ma["set_a"] == mb["set_b"]) & (ma["e1"] < mb["e2"]))
        .select(ma["dataset"], F.col("e1").alias("entity_a"), F.col("e2").alias("entity_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)
