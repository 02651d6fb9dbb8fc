"""Exact duplicates against grouping by the text itself."""

import hashlib
import random
import re

from segmentary.llm.block_names import BLOCK_BYTES, exact_duplicates


def _want(rows):
    texts = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for _, text in rows]
    out = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        ids = [i for (i, _), other in zip(rows, texts, strict=True) if other == text]
        known = [i for i in ids if i is not None]
        out.append((doc_id, max(known, default=None), len(ids), hashlib.sha256(text.encode()).hexdigest()))
    return out


def test_groups_are_those_of_equal_texts(spark):
    """Texts that differ in one byte, in length or in the case of other letters, around the borders of blocks."""
    draw = random.Random(3)
    base = "".join(draw.choices("abcdefgh \nÉß", k=9 * BLOCK_BYTES))
    texts = [None, "", "a", "A", "É", "é", " "]
    for size in (BLOCK_BYTES - 1, BLOCK_BYTES, BLOCK_BYTES + 1, 2 * BLOCK_BYTES, 5 * BLOCK_BYTES + 7, 8 * BLOCK_BYTES):
        text = base[:size]
        texts += [text, text.replace("a", "A"), text[:-1] + "x", "x" + text[1:], text + base[:BLOCK_BYTES], text + " "]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t) for i, t in enumerate(texts[::3])]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == sorted(_want(rows))
    assert sorted(r["doc_id"] for r in found if r["kept"]) == sorted({r["keep_id"] for r in found})


def test_odd_rows(odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    found = exact_duplicates(odd_docs).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=key) == sorted(_want(rows), key=key)
    assert sum(r["kept"] for r in found) == len({r["text_sha256"] for r in found})
    assert exact_duplicates(no_docs).count() == 0
