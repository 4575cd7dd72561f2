"""Set similarity search and fuzzy string matching without an all-pairs comparison."""

from __future__ import annotations

import math
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    log,
    xxhash64,
)

from playmart.operators.grouping import count_by, set_fingerprint, with_group_aggregates
from playmart.operators.joins import null_safe_join, hint_shuffle_join, tiled_join
from playmart.operators.rows import union_all
from playmart.storage.scratch import materialize

# Up to this many entries, direct comparison is cheaper than building a deletion index.
MAX_DIRECT_COMPARISONS = 256

# Entries up to this length use deletion signatures; longer ones use segment signatures.
_SHORT_ENTRY_LENGTH = 32

# Sets larger than this are hashed across multiple tasks.
_ITEMS_PER_TASK = 100_000


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    band_size: int = 4,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Find owner pairs ``a < b`` whose item sets have a Jaccard ``similarity`` >= ``threshold``.

    ``members`` must have distinct ``owner`` and ``item`` rows. ``shared`` is the intersection size.
    Candidates come from MinHash LSH and are verified exactly, so there are no false positives. A
    pair at the threshold is missed with probability ``miss_rate``, and more similar pairs far less
    often. Identical sets are deduplicated before the search.

    Whether a pair is found depends only on its two sets. A larger ``band_size`` needs more bands
    but yields fewer false candidates, which is worthwhile with many millions of owners.
    """
    owners = members.groupBy("owner").agg(
        count("*").alias("size"), set_fingerprint("item").alias("set")
    )
    owners = materialize(owners.filter(f"size >= {min_size}"), "set-owners")
    sets = materialize(
        null_safe_join(members, owners, ["owner"]).drop("owner").distinct(), "sets"
    )
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-min(threshold, 0.99) ** band_size)
    )

    buckets = _find_shared_lsh_buckets(sets, num_bands, band_size)
    left, right = (
        buckets.toDF("bucket", f"set_{side}", f"size_{side}") for side in "ab"
    )
    # Sets that meet the threshold fall in the same or adjacent size classes.
    size_class_a, size_class_b = (
        floor(log(1.001 / threshold, f"size_{side}")) for side in "ab"
    )
    left = left.withColumn("size_class", explode(array(size_class_a, size_class_a + 1)))
    right = right.withColumn("size_class", size_class_b)
    candidates = (
        tiled_join(left, right, ["bucket", "size_class"])
        .filter("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .filter(f"size_a >= {threshold} * size_b")
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
    items_a = null_safe_join(
        candidates, sets.selectExpr("set AS set_a", "item"), ["set_a"]
    )
    shared_items = null_safe_join(
        items_a, sets.selectExpr("set AS set_b", "item"), ["set_b", "item"]
    )
    similar_pairs = (
        count_by(shared_items, candidates.columns, "shared")
        .selectExpr(
            "set_a",
            "set_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )
    duplicate_sets = count_by(owners, ["set", "size"], "owners").filter("owners > 1")
    return _expand_to_owner_pairs(
        similar_pairs.union(duplicate_sets.selectExpr("set", "set", "size", "1D")),
        owners,
    )


def find_fuzzy_matches(
    texts: DataFrame,
    entries: DataFrame,
    max_edits: int,
    direct: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Match each ``text`` to every ``entry`` in the same ``scope`` within ``max_edits``.

    Both inputs must have distinct rows. ``edits`` is the Levenshtein distance. Scopes with at most
    ``direct`` entries compare all pairs. Larger scopes use signatures as blocking keys; every pair
    within ``max_edits`` shares a signature, so no match is missed.
    """
    large_scopes = count_by(entries, ["scope"], "entries").filter(f"entries > {direct}")
    if large_scopes.isEmpty():
        pairs = null_safe_join(texts, entries, ["scope"])
    else:
        texts = materialize(texts, "texts")
        pairs = null_safe_join(
            texts,
            null_safe_join(entries, large_scopes, ["scope"], "left_anti"),
            ["scope"],
        )
        texts, entries = (
            null_safe_join(side, large_scopes, ["scope"], "left_semi")
            for side in (texts, entries)
        )
        pairs = pairs.unionByName(_join_on_signatures(texts, entries, max_edits))
    return pairs.withColumn("edits", levenshtein("text", "entry", max_edits)).filter(
        "edits >= 0"
    )


def _find_shared_lsh_buckets(
    sets: DataFrame, num_bands: int, band_size: int
) -> DataFrame:
    """Return each set's LSH ``bucket`` per band, keeping only buckets with multiple sets."""
    hashed = sets.select("set", "size", xxhash64("item").alias("hash"))
    salt = expr(f"pmod(hash, size DIV {_ITEMS_PER_TASK} + 1)")
    minhashes = (
        f"min(xxhash64(hash, {seed}))" for seed in range(num_bands * band_size)
    )
    signature = ", ".join(
        f"xxhash64({', '.join(band)})" for band in batched(minhashes, band_size)
    )
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (
        hashed.repartition(num_partitions, "set", salt)
        .groupBy("set", "size")
        .agg(expr(f"array({signature}) AS signature"))
        .select("set", "size", explode("signature").alias("bucket"))
    )
    buckets = materialize(buckets, "bands")
    with_counts = with_group_aggregates(buckets, ["bucket"], count("*").alias("sets"))
    return materialize(
        with_counts.filter("sets > 1").select("bucket", "set", "size"), "buckets"
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    left = null_safe_join(
        set_pairs, owners.selectExpr("set AS set_a", "owner AS x"), ["set_a"]
    )
    right = owners.selectExpr("set AS set_b", "owner AS y")
    return (
        tiled_join(materialize(left, "set-pairs"), right, ["set_b"])
        .filter("set_a != set_b OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "shared", "similarity")
    )


def _join_on_signatures(
    texts: DataFrame, entries: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate text and entry pairs that share a signature.

    Signatures are numerous, so only hashed IDs are shuffled with them. A hash collision can add a
    candidate but never drops one.
    """
    texts = texts.withColumn("text_id", xxhash64("scope", "text"))
    entries = entries.withColumn("entry_id", xxhash64("scope", "entry"))
    probes = _generate_signatures(texts, "text", max_edits, slack=max_edits)
    index = hint_shuffle_join(
        _generate_signatures(entries, "entry", max_edits, slack=0)
    )
    candidates = null_safe_join(probes, index, ["signature"])
    with_text = null_safe_join(
        candidates.drop("signature").distinct(), texts, ["text_id"]
    )
    return null_safe_join(with_text, entries, ["scope", "entry_id"]).select(
        "scope", "text", "entry"
    )


def _generate_signatures(
    df: DataFrame, column: str, max_edits: int, slack: int
) -> DataFrame:
    """Generate signatures for matching entries whose length differs by at most ``slack``."""
    # Repartition while the data is small, since the explodes below multiply the rows a hundredfold.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strings = df.repartition(num_partitions, f"{column}_id").withColumnRenamed(
        column, "string"
    )
    short_df = strings.filter(f"length(string) - {slack} <= {_SHORT_ENTRY_LENGTH}")
    long_df = strings.filter(f"length(string) + {slack} > {_SHORT_ENTRY_LENGTH}")
    signatures = union_all(
        [
            _deletion_signatures(short_df, max_edits),
            _segment_signatures(long_df, max_edits, slack),
        ]
    )
    return signatures.select(f"{column}_id", "signature").distinct()


def _deletion_signatures(strings: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of each string with up to ``max_edits`` characters deleted.

    Strings within that edit distance always share a variant (symmetric delete algorithm).
    """
    variants = strings.withColumn("at", lit(1))
    for _ in range(max_edits):
        # Delete from left to right; a position past the end of the string is a no-op.
        variants = variants.withColumn(
            "at", expr("explode(sequence(at, length(string) + 1))")
        )
        variants = variants.withColumn(
            "string", expr("left(string, at - 1) || substr(string, at + 1)")
        )
    return variants.withColumn("signature", xxhash64("scope", "string"))


def _segment_signatures(strings: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Hash ``max_edits + 1`` segments per string, varying length and position by up to ``slack``.

    By the pigeonhole principle, at least one segment of an entry appears unchanged in a matching
    text, near its original position.
    """
    start, end = (
        f"int(size * {index} DIV {max_edits + 1})" for index in ("part", "(part + 1)")
    )
    segment = f"substr(string, {start} + shift + 1, {end} - {start})"
    offsets = expr(f"explode(sequence(-{slack}, {slack}))")
    return (
        strings.withColumn("longer", offsets)
        .withColumn("shift", offsets)
        .filter(f"abs(shift) + abs(shift + longer) <= {max_edits}")
        .withColumn("size", expr("length(string) + longer"))
        .withColumn("part", expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn("signature", expr(f"xxhash64(scope, size, part, {segment})"))
    )
