"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A document's set holds its distinct five-word shingles. The global order of
shingles (by hash) is cut into fragments; every set is stored fragment by
fragment, overlaps are counted in each fragment apart and summed per pair.
Only pairs that can reach the threshold are counted: equal sets are joined
first and stand for one node, and nodes become candidates when the first
shingles of their sets agree under several reorderings of the same universe
(80 bands of 7; a pair at similarity 0.8 is missed with probability 7e-9).

No step emits all pairs of a group. In each group of agreeing nodes every
node is compared with one hub, the node that agrees with most others; links
found are joined to components. Only nodes outside the hub's component are
then compared with the rest of their group, and only where their distances
to the hub differ by no more than a link spans (Jaccard distance is a metric).
Of these, a set that holds too many shingles found in no other set is left
out: what remains of it is too small to reach the threshold with any partner.

Defined results: A-Z count as lower case; words are split at ASCII white
space; a text with fewer than five words is one shingle; a text without
words, or null, has an empty set and links with nothing; equal rows link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.llm.components import component_roots
from segmentary.llm.hot_keys import join_groups
from segmentary.llm.staging import staged
from segmentary.llm.text_arrays import WordHasher, mixed, text_chunks
from segmentary.sources.tables import read_table

WORDS = 5
PERCENT = 80
BANDS, ROWS = 80, 7
FRAGMENTS = 4
# Sets with fewer shingles reach the threshold only with an equal set.
LEAST_LINKED = 4

_rng = np.random.default_rng(97)
_PLACE = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TURN = (_rng.integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFT = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_ROW = _rng.integers(1, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _rng.integers(1, 2**63, BANDS, dtype=np.uint64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hasher = WordHasher()
    for _, data, offsets in text_chunks(column):
        words, first = hasher(data, offsets)
        n = len(words)
        grams = np.zeros(max(n - WORDS + 1, 0), dtype=np.uint64)
        for i in range(WORDS):
            grams += mixed(words[i : i + len(grams)] * _PLACE[i])
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= WORDS:
                yield np.unique(mixed(grams[a : b - WORDS + 1]))
            elif b > a:
                yield mixed(np.add.reduce(mixed(words[a:b] * _PLACE[: b - a]), keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)


def set_key(grams: np.ndarray) -> int:
    """A 64-bit key of the set."""
    return int(mixed(np.add.reduce(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One key per band, from the first shingle of the set under each reordering."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (short[i : i + 2048] * _TURN + _SHIFT).min(axis=1), out=least)
    rows = mixed(least.astype(np.uint64).reshape(BANDS, ROWS) + _ROW)
    return mixed((rows * _ROW).sum(axis=1, dtype=np.uint64) ^ _BAND).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for grams in shingle_sets(batch.column(1)):
            sizes.append(len(grams))
            keys.append(set_key(grams) if len(grams) else None)
            bands.append(band_keys(grams) if len(grams) >= LEAST_LINKED else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "bands"])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, fragment, grams): each set cut at fixed places of the global order."""
    cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS))
    for batch in batches:
        nodes, fragments, parts, size = [], [], [], 0
        for grams in shingle_sets(batch.column(0)):
            if len(grams):
                key = set_key(grams)
                for f, part in enumerate(np.split(grams, np.searchsorted(grams, cuts))):
                    nodes.append(key)
                    fragments.append(f)
                    parts.append(part.view(np.int64))
                size += len(grams)
            if size > 1 << 20:
                yield _fragment_batch(nodes, fragments, parts)
                nodes, fragments, parts, size = [], [], [], 0
        yield _fragment_batch(nodes, fragments, parts)


def _fragment_batch(nodes: list, fragments: list, parts: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(fragments, pa.int32()), pa.array(parts, pa.list_(pa.int64()))], ["node", "fragment", "grams"])


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, na, b, nb) with ``overlap``, counted in each fragment and summed, and their Jaccard distance ``away``."""
    left = sets.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("left_grams"))
    right = sets.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("right_grams"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "na", "nb", F.size(F.array_intersect("left_grams", "right_grams")).alias("overlap"))
    both = partial.groupBy("a", "b", "na", "nb").agg(F.sum("overlap").alias("overlap"))
    return both.withColumn("away", 1 - F.col("overlap") / (F.col("na") + F.col("nb") - F.col("overlap")))


def _links(compared: DataFrame) -> DataFrame:
    return compared.where(100 * F.col("overlap") >= PERCENT * (F.col("na") + F.col("nb") - F.col("overlap"))).select("a", "b")


def _may_link(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``nodes`` (node, n) that share enough shingles with others among them to link at all.

    The only owner of a shingle is known from the shingle's own count, so no
    group of owners is ever gathered.
    """
    grams = sets.join(nodes, "node", "left_semi").select("node", F.explode("grams").alias("gram"))
    owned = grams.groupBy("gram").agg(F.count("*").alias("owners"), F.min("node").alias("node")).where("owners = 1")
    own = owned.groupBy("node").agg(F.count("*").alias("own"))
    return nodes.join(own, "node", "left").where(100 * (F.col("n") - F.coalesce("own", F.lit(0))) >= PERCENT * F.col("n")).select("node")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row: the smallest doc_id reachable by links, itself included."""
    described = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_describe, "doc_id long, n_shingles long, node long, bands array<long>"), "shingle-sets")
    nodes = described.where(F.col("bands").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("example"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    nodes = staged(nodes, "distinct-sets")
    places = nodes.select("node", "n", F.explode("bands").alias("band"))
    crowds = places.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    shared = staged(places.join(crowds, "band"), "shared-bands")
    central = shared.groupBy("node").agg(F.sum("crowd").alias("agreed"))
    hubs = shared.join(central, "node").groupBy("band").agg(F.max(F.struct("agreed", "node", "n")).alias("hub")).select("band", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n"))
    shared = staged(shared.join(hubs, "band").select("band", "node", "n", "hub", "hub_n"), "band-hubs")

    wanted = shared.select("node").distinct().join(nodes.select("node", "example"), "node").select(F.col("example").alias("doc_id")).distinct()
    wanted = staged(wanted, "compared-documents")
    sets = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi").select("text").mapInArrow(_fragments, "node long, fragment int, grams array<long>")
    sets = staged(sets.dropDuplicates(["node", "fragment"]), "set-fragments")

    star = shared.where("node <> hub").select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("hub").alias("b"), F.col("hub_n").alias("nb")).distinct()
    star = staged(overlaps(star, sets), "hub-overlaps")
    links = _links(star)
    roots = component_roots(links)

    hub_roots = roots.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    known = star.select(F.col("a").alias("node"), F.col("b").alias("hub"), "away")
    rooted = shared.join(roots, "node", "left").join(hub_roots, "hub", "left").join(known, ["node", "hub"], "left").select(
        "band", "node", "n", F.coalesce("root", "node").alias("root"), F.coalesce("away", F.lit(0.0)).alias("away"), F.coalesce("hub_root", "hub").alias("hub_root"))
    rooted = staged(rooted.withColumn("stray", F.col("root") != F.col("hub_root")).drop("hub_root"), "band-roots")
    open_bands = rooted.where("stray").select("band").distinct()
    rooted = rooted.join(open_bands, "band", "left_semi")
    linkable = staged(_may_link(rooted.select("node", "n").distinct(), sets), "linkable-sets")
    rooted = rooted.join(linkable, "node", "left_semi")
    one = rooted.where("stray").toDF("band", "a", "na", "root_a", "away_a", "stray_a")
    two = rooted.toDF("band", "b", "nb", "root_b", "away_b", "stray_b")
    reachable = F.abs(F.col("away_a") - F.col("away_b")) <= 1 - PERCENT / 100 + 1e-9
    alike = 100 * F.least("na", "nb") >= PERCENT * F.greatest("na", "nb")
    rest = one.join(two, (one["band"] == two["band"]) & (F.col("root_a") != F.col("root_b")) & (~F.col("stray_b") | (F.col("a") < F.col("b"))) & reachable & alike)
    links = links.union(_links(overlaps(rest.select("a", "na", "b", "nb").distinct(), sets)))
    roots = staged(component_roots(links), "document-roots")

    rooted = described.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select("doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component of ``docs``, unchanged: that with the smallest doc_id; rows without one come last.

    Every row has a key of its own here, as ids may be missing or repeated.
    """
    keyed = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    found = similar_documents(keyed.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    rows = staged(keyed.select("__row", "doc_id").join(found, "__row"), "row-components")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row")).alias("first")
    groups = staged(rows.groupBy("component_id").agg(F.count("*").alias("n"), first).where("n > 1"), "near-duplicate-groups")
    dropped = join_groups(rows.select("__row", "component_id"), groups, ["component_id"], "n").where("__row <> first.__row").select("__row")
    return keyed.join(staged(dropped, "dropped-documents"), "__row", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document of the folder."""
    return similar_documents(read_table(spark, folder, "documents"))
