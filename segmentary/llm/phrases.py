"""Collocations: words that stand together more often than apart.

A phrase of two or three words is scored by how often it occurs against its
two parts, at its weakest cut. Only phrases with a least number of
occurrences count, and these are found as Toivonen proposed: a sample of the
documents suggests which phrases are frequent, and one pass over all
documents counts, exactly, the suggested phrases and their negative border,
that is every phrase whose own shorter parts were all suggested. Where a
phrase turns out frequent that was not suggested, longer phrases may have
been missed, and another pass counts those that became possible; the search
ends once a pass brings nothing new.

The suggestions reach the tasks as a bitmap of fixed size, however many there
are. A bit set by chance makes a pass count more phrases, never fewer, so the
counts of frequent phrases are exact whatever the sample and the data's size.

Defined results: a null text is empty, a null language ``und``; equal rows
count each; rows without words add nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.llm.staging import staged
from segmentary.llm.text_arrays import flat_texts, slice_hashes, text_chunks
from segmentary.sources.tables import read_table

LONGEST = 3
LEAST_COUNT = 10
ABSORBED_PERCENT = 50
REPORTED = 2000
# One document in SAMPLE suggests phrases, those that it and the others hold LEAST_IN_SAMPLE times.
SAMPLE, LEAST_IN_SAMPLE = 8, 2
BITS = 1 << 26
CHUNK_BYTES = 1 << 20
BATCH = 1 << 18
# Phrases are ranked in this many parts before the best of all parts are ranked.
PARTS = 256

_BLANK, _END = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``data`` one after the other, and the offsets between them."""
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased words of a chunk with one blank after each: bytes, offsets, and each word's piece and text."""
    kind = _KIND[data]
    inside = kind == 0
    # A text ends a word even where no separator stands between it and the next text.
    firsts = np.zeros(len(data) + 1, dtype=bool)
    firsts[offsets] = True
    begins = inside & (firsts[:-1] | np.concatenate(([True], ~inside[:-1])))
    ends = inside & (firsts[1:] | np.concatenate((~inside[1:], [True])))
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    piece = np.cumsum(kind == _END)[start] + text
    words, places = _gathered(np.append(_LOWER[data], np.uint8(0)), start, stop - start + 1)
    words[places[1:] - 1] = 0x20
    return words, places, piece, text


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - (BITS.bit_length() - 1))).astype(np.int64)


def _has(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _phrase_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit of each (lang, phrase)."""
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            langs, edges = flat_texts(batch.column(0).slice(first, len(offsets) - 1))
            edges = edges - edges[0]
            hashes = slice_hashes(data, offsets[:-1], offsets[1:]) ^ slice_hashes(langs, edges[:-1], edges[1:])
            yield pa.RecordBatch.from_arrays([pa.array(_bits(hashes) + 1)], ["bit"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all ``phrases`` (lang, phrase) set."""
    bits = phrases.select("lang", "phrase").mapInArrow(_phrase_places, "bit long")
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros(BITS // 8, dtype=np.uint8)
    for row in parts.collect():  # at most BITS / 32768 rows of 4 KB
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        bitmap[(row["part"] - 1) * len(part) :][: len(part)] = part
    return bitmap


def _counter(wanted: Callable[[], np.ndarray] | None, counted: Callable[[], np.ndarray] | None) -> Callable:
    """Counts, chunk by chunk, the phrases that ``wanted`` admits and ``counted`` did not; all phrases without ``wanted``.

    The phrase "" stands for the number of words.
    """
    def admitted(bitmap: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        known = _has(bitmap, shorter)
        return known[:-1] & known[1:]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = wanted and wanted(), counted and counted()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                words, places, piece, text = spaced_words(data, offsets)
                if not len(piece):
                    continue
                langs = batch.column(0).slice(first, len(offsets) - 1).dictionary_encode()
                names, edges = flat_texts(langs.dictionary)
                codes = langs.indices.to_numpy()[text]
                marks = slice_hashes(names, edges[:-1], edges[1:])[codes]
                shorter = None
                for n in range(1, LONGEST + 1):
                    begin, end = places[: len(piece) - n + 1], places[n:] - 1
                    if not len(begin):
                        break
                    take = piece[: len(begin)] == piece[n - 1 :]
                    if now is not None and n > 1:
                        take &= admitted(now, shorter)
                        if before is not None:
                            take &= ~admitted(before, shorter)
                    elif before is not None:
                        take[:] = False
                    if now is not None and n < LONGEST:
                        shorter = _bits(slice_hashes(words, begin, end) ^ marks[: len(begin)])
                    at = np.flatnonzero(take)
                    for code, lang in enumerate(langs.dictionary):
                        here = at[codes[at] == code]
                        for i in range(0, len(here), BATCH):
                            part = here[i : i + BATCH]
                            yield _batch(lang, words, begin[part], end[part], n == 1)

    return count


def _batch(lang: pa.Scalar, words: np.ndarray, begin: np.ndarray, end: np.ndarray, total: bool) -> pa.RecordBatch:
    data, offsets = _gathered(words, begin, end - begin)
    phrases = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    counts = pc.value_counts(phrases)
    phrases, counts = counts.field(0), counts.field(1)
    if total:
        phrases, counts = pa.concat_arrays([phrases, pa.array([""])]), pa.concat_arrays([counts, pa.array([len(begin)], pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(phrases), pa.string()), phrases, counts], ["lang", "phrase", "f"])


def _counts(texts: DataFrame, counter: Callable, least: int) -> DataFrame:
    """(lang, phrase, f) of phrases with at least ``least`` occurrences, and the number of words as phrase ""."""
    found = texts.select("lang", "text").mapInArrow(counter, "lang string, phrase string, f long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == ""))


def _words(phrase: Column | str) -> Column:
    return F.size(F.split(phrase, " "))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, f): the exact counts of all phrases of up to three words with ``least`` occurrences; phrase "" counts the words."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    suggested = _counts(sample, _counter(None, None), LEAST_IN_SAMPLE)
    members, before, found = _bitmap(suggested.where(_words("phrase") < LONGEST)), None, None
    while True:
        now = spark.sparkContext.broadcast(members)
        counter = _counter(lambda now=now: now.value, before and (lambda before=before: before.value))
        counts = staged(_counts(texts, counter, least), "phrase-counts")
        found = counts if found is None else found.union(counts)
        grown = members | _bitmap(counts.where(_words("phrase") < LONGEST))
        if np.array_equal(grown, members):
            return found
        before, members = now, grown


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language; a, l, r count the phrase and its parts, n all words."""
    counts = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    whole = counts.select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).where(F.size("words") > 1)
    joined = lambda first, count: F.array_join(F.slice("words", first, count), " ")

    inner = F.array(joined(F.lit(1), F.size("words") - 1), joined(F.lit(2), F.size("words") - 1))
    longer = whole.where(F.size("words") == LONGEST).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))

    cuts = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"), "words").select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    # Decimals hold these products exactly; div cuts off the fraction.
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < ABSORBED_PERCENT * F.col("a")))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= reported)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= reported)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language among the documents of the folder."""
    return collocations(read_table(spark, folder, "documents"))
