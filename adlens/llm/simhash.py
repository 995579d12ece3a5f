"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the bitwise majority of its shingles' hashes, so
texts that share most shingles differ in few bits.  To find all fingerprints within a
few bits of each other without comparing all pairs, each is cut into segments: two
fingerprints that differ in at most ``max_distance`` bits must agree in some segment up
to a much smaller number of bits.  Every fingerprint is filed under its own value of
each segment and looks up the few values around it; what meets there is compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.session import ensure_rdd_checkpoint_dir

HASH_SEED = 42
#: Fingerprints compared in one call; larger buckets are dealt out in pairs of blocks.
BLOCK_ROWS = 4096
#: Shingle hashes whose bits are counted at once, which bounds memory on long texts.
_COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text as an unsigned number.

    ASCII capitals are lowered and words end at ASCII white space.  A bit is set if
    more than half of the shingles' XXH64 hashes have it set, repeated shingles
    counting each time.  A text with fewer words than a shingle is one shingle; one
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _COUNTED_AT_ONCE):
        octets = hashes[at : at + _COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """``fingerprint`` of each text as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(bits.view(np.int64))

    return of(text)


def segment_radii(segments: int, max_distance: int) -> list[int]:
    """How far each segment must be searched so that no pair within ``max_distance`` is
    missed: if every segment differed by more than its radius, the bits would sum to
    more than ``max_distance``.  Segments with radius -1 need no search."""
    each, rest = divmod(max_distance, segments)
    return [each if i <= rest else each - 1 for i in range(segments)]


def near_links(prints: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """Links between fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has distinct longs ``fingerprint`` and a long ``node`` that names each.
    Returns pairs ``a``, ``b`` of nodes that connect exactly what all pairs within the
    distance would connect, but only as many as are needed for that: in a dense group,
    no more than a tree within each bucket.
    """
    width = 64 // segments
    lookups = []
    for i, radius in enumerate(segment_radii(segments, max_distance)):
        if radius < 0:
            continue
        bits = width if i < segments - 1 else 64 - width * (segments - 1)
        own = F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << bits) - 1 if bits < 64 else -1))
        around = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]
        # Of two values, the larger one looks up the smaller, so each pair meets once.
        keys = F.filter(F.transform(F.array(*map(F.lit, around)), lambda flip: own.bitwiseXOR(flip.cast("long"))), lambda k: k <= own)
        segment = F.lit(i).alias("segment")
        lookups.append(F.transform(keys, lambda k: F.struct(segment, k.alias("value"), (k == own).alias("filed"))))
    met = prints.select("node", "fingerprint", F.explode(F.concat(*lookups)).alias("at")).select("node", "fingerprint", "at.*")
    bucket = Window.partitionBy("segment", "value")
    met = met.select("*", F.count("*").over(bucket).alias("n"), F.max("filed").over(bucket).alias("used")).where("used and n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    met = met.withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    met = met.select("segment", "value", *pair, "node", "fingerprint")

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(group["fingerprint"].to_numpy(), group["node"].to_numpy(), max_distance), columns=["a", "b"])

    return met.groupBy("segment", "value", "low", "high").applyInPandas(linked, "a long, b long")


def spanning_links(prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Pairs of ``nodes`` within the distance that connect all that are connected,
    found by walking from each fingerprint to those near it that were not yet reached."""
    prints = prints.astype(np.int64).view(np.uint64)  # the bits of negative numbers count as they are
    links, left = [], np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_distance
            found, left = left[near], left[~near]
            links += [(int(nodes[at]), int(nodes[i])) for i in found]
            reached += found.tolist()
    return links


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it is in.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    a group is everything that links reach.  Returns the id column, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest id of the group, which is the
    document's own id if nothing is near it.  Null and empty texts share fingerprint 0
    and so are one group.  Ids are longs; repeated rows are returned as often as given,
    and other columns are not looked at.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_column).alias("id"), fingerprint_column(text_column, shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    groups = connected_components(near_links(distinct, max_distance))
    found = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
