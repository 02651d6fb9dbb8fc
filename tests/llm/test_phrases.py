"""Collocations against counting every phrase."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from segmentary.llm import phrases
from segmentary.llm.phrases import collocations


def _want(rows, least, reported):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                count.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for (lang, *words), a in count.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(10**6 * a * a // (count[lang, *words[:k]] * count[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        inside = [f for (other, *longer), f in count.items() if other == lang and len(longer) == 3 and len(words) == 2 and words in (longer[:2], longer[1:]) and f >= least]
        if all(100 * f < 50 * a for f in inside):
            out.append((lang, " ".join(words), a, count[lang, *words[:k]], count[lang, *words[k:]], total[lang], score))
    ranked = []
    for lang in total:
        best = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:reported]
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(best, 1)]
    return sorted(ranked)


def _made_texts(seed, n):
    """Random words of uneven frequency with some fixed phrases, odd separators and letters beyond ASCII."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ß x"]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(draw.randrange(0, 40)):
            parts.append(draw.choice(["New York City", "of the", "Of  the", "rock\tand roll", words[int(draw.random() ** 3 * len(words))]]))
            parts.append(draw.choice([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]))
        rows.append((draw.choice(["en", "en", "de", None]), "".join(parts) if i % 50 else None))
    return rows


def test_collocations_match_a_full_count(spark):
    for seed, reported in ((1, 2000), (2, 15)):
        rows = _made_texts(seed, 400)
        docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string").repartition(4)
        want = _want(rows, 10, reported)
        assert len(want) > 40
        assert sorted(map(tuple, collocations(docs, reported=reported).collect())) == want


def test_phrases_missing_in_the_sample_are_found(spark):
    """The sample sees none of these documents' words, so every phrase comes from later passes."""
    unseen = spark.range(2000).where(F.pmod(F.xxhash64("id"), F.lit(phrases.SAMPLE)) != 0).limit(12)
    docs = unseen.select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("one two three").alias("text"))
    assert [tuple(r) for r in collocations(docs).collect()] == [("en", 1, "one two three", 12, 12, 12, 36, 1000000)]


def test_odd_rows(odd_docs, no_docs):
    rows = [(r["lang"], r["text"]) for r in odd_docs.collect()]
    assert sorted(map(tuple, collocations(odd_docs, least=2).collect())) == _want(rows, 2, 2000)
    assert collocations(no_docs).count() == 0
