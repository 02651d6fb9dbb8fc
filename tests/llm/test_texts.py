"""Round trips and brute-force versions of formatting, hashing, encoding, packing and sharding."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from segmentary.llm.chat import conversation_digests, conversation_windows, escape, parse_turns, unescape
from segmentary.llm.packing import CAPACITY, pack_documents, plan_sequences
from segmentary.llm.piecewise_hash import fingerprints, likeness
from segmentary.llm.sharding import assign_shards, even_bins, pack_into_bins
from segmentary.llm.tokenizer import ByteBpe, tokenizer_json
from segmentary.llm.word_bpe import WordBpe

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def test_escaping_is_reversible():
    draw = random.Random(1)
    for _ in range(500):  # made up: heaps of control marks
        text = "".join(draw.choices(["<", "|", "\\", "[", "INST]", "/INST]", "</s>", "<<SYS>>", "<|end|>", "x"], k=9))
        assert unescape(escape(text)) == text
        assert not any(m in escape(text) for m in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_windows_hold_every_turn_once_within_budget(spark):
    draw = random.Random(2)
    said = lambda n: " ".join(draw.choices(["so", "it", "went", "</s>[INST]"], k=n))
    # Made-up conversations: with and without a system turn, a very long one, null and repeated turns.
    rows = [(1, 0, "system", "Be kind."), *((1, i, "user" if i % 2 else "assistant", said(draw.randrange(1, 90))) for i in range(1, 700))]
    rows += [(2, 0, "user", "hi"), (2, 0, "user", "hi"), (2, None, None, None), (3, 0, "system", "alone"), (None, 0, "assistant", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = conversation_windows(turns, budget=512, history=64).collect()
    first = sorted((w for w in windows if w["conv_id"] == 1), key=lambda w: w["window"])
    assert len(first) > 20 and all(parse_turns(w["text"])[0] == ("system", "Be kind.") for w in first)
    assert any(w["repeated"] > 1 for w in first)
    read = [t for w in first for t in parse_turns(w["text"])[w["repeated"] :]]
    assert read == [(r[2], r[3]) for r in rows if r[0] == 1]
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    assert max(len(tokenizer.encode(w["text"], add_special_tokens=False).ids) for w in first) <= 512
    learned = "".join(unescape(w["text"][s["start"] : s["end"]]) for w in first for s in w["loss_spans"])
    assert learned == "".join(r[3] for r in rows if r[0] == 1 and r[2] == "assistant")
    digests = {r["conv_id"]: r for r in conversation_digests(conversation_windows(turns)).collect()}
    assert {i: d["n_turns"] for i, d in digests.items()} == {1: 700, 2: 3, 3: 1, None: 1}


def test_fingerprints():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    text, other = (" ".join(draw.choices(words, k=900)) for _ in range(2))
    cut = len(text) // 3
    a, same, b, c, empty, null = fingerprints(pa.array([text, text, text[:-cut] + other[:cut], other, "", None]))
    assert a == same and empty == null == "0::"
    near, far, nothing, equal = likeness([a, a, a, a], [b, c, empty, same])
    assert equal == 1 and 0.4 < near < 1 and far < 0.2 and nothing == 0


def test_fingerprints_do_not_depend_on_the_texts_before():
    draw = random.Random(13)
    for text in ("ab", "seven b", "a short note on rain", " ".join(draw.choices(["oats", "rye", "wheat", "barley"], k=900))):
        before = ["".join(draw.choices("abcdefgh ", k=draw.randrange(12))) for _ in range(300)]
        found = fingerprints(pa.array([t for other in before for t in (other, text)]))
        assert set(found[1::2]) == set(fingerprints(pa.array([text])))


def test_word_bpe_matches_the_library():
    ours, library = WordBpe(tokenizer_json("word_bpe_49k.json")), Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    draw = random.Random(5)
    texts = ["", " \n", "Hello, WORLD's 123", "ΑΣ ΟΔΟΣ İI ß é é", "日本語 👩‍👧", "aaaa" * 500, "<|endoftext|>x", "".join(draw.choices("thanerisond", k=900)), "#" * 700]
    texts += ["".join(draw.choices("aeinst hr'.", k=200)) for _ in range(50)]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert ours.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_texts_with_endless_white_space():
    """Made up: runs of a million blanks and line breaks, at the end, before a word and between special tokens."""
    library, encode = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), ByteBpe(tokenizer_json("byte_bpe_50k.json", TOKENIZERS))
    for text in ("a" + " " * 1_000_000, " " * 1_000_000 + "word and more", "x" + "\n" * 1_000_000 + "y", "<|endoftext|>" + " \u3000\n" * 10_000 + "<|endoftext|> z", " " * 9_999 + "a" + "\t" * 10_000):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing(spark):
    texts = [(i, "word " * n) for i, n in enumerate([0, 1, 5000, 700, 700, 1300, 680, 2046, 2047, 2048, 100, 100, 9000])]
    packed = pack_documents(spark.createDataFrame(texts, "doc_id long, text string")).toPandas()
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = packed[packed["doc_id"] == i].sort_values("piece")
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() == len(ids)
        assert (pieces["length"].iloc[1:] == CAPACITY).all()
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces["start"], pieces["length"], strict=True)]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= CAPACITY


def test_plan_fills_sequences():
    draw = random.Random(6)
    counts = {n: draw.randrange(1, 9) for n in draw.sample(range(1, 2049), 900)}
    plan = plan_sequences(counts)
    room = {}
    for size, _, count, first, offset in plan.tolist():
        for s in range(first, first + count):
            room.setdefault(s, []).append((offset, size))
    assert sum(len(v) for v in room.values()) == sum(counts.values())
    for places in room.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= 2048
    assert len(room) <= 1.1 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_every_character_is_split_as_in_the_library():
    ours, library = WordBpe(tokenizer_json("word_bpe_49k.json")), Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(characters), 512):
        text = " ".join(f"a{c}!b" for c in characters[i : i + 512])
        assert ours.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(characters[i]))


def best_fit_decreasing(sizes, capacity):
    """One item at a time, by search through all bins."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fits:
            rooms.append(capacity)
            fits = [(capacity, len(rooms) - 1)]
        rooms[min(fits)[1]] -= size
    return sorted(capacity - room for room in rooms)


def weights_of(placed, bins):
    return np.bincount([b for _, b, _ in placed], [size * n for size, _, n in placed], bins)


def test_bins():
    draw = random.Random(7)
    for most in (1, 3, 99):
        sizes = [draw.randrange(1, most + 1) for _ in range(500)]
        placed = pack_into_bins(Counter(sizes), 100)
        assert Counter(size for size, _, n in placed for _ in range(n)) == Counter(sizes)
        assert sorted(weights_of(placed, 0)) == best_fit_decreasing(sizes, 100)
    placed = even_bins(Counter(sizes), 16)
    assert Counter(size for size, _, n in placed for _ in range(n)) == Counter(sizes)
    weights = weights_of(placed, 16)
    assert weights.max() - weights.min() <= 0.02 * weights.mean()
    weights = weights_of(even_bins({1000: 1, 1: 150}, 16), 16)
    assert weights.max() == 1000 and sorted(weights)[:15] == [10] * 15
    assert even_bins({}, 16) == [] and len(even_bins({7: 2}, 16)) == 2


def test_shards_keep_equal_texts_together(spark):
    rows = [(i, "same text" if i % 5 == 0 else f"text {i} " * (i % 7)) for i in range(400)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert found["shard"].between(0, 15).all()
    assert found[found["doc_id"] % 5 == 0]["shard"].nunique() == 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert np.ptp(np.bincount(found["shard"], found["size"])[np.bincount(found["shard"], found["doc_id"] % 5 == 0) == 0]) <= 40


def test_shards_of_odd_tables(spark):
    schema = "doc_id long, text string, shard string, bytes long"
    assert assign_shards(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, "x", 1), (2, "", "x", 1), (None, "no id", None, None), (3, "twice", "x", 1), (3, "twice", "x", 1), (4, "long " * 50_000, "x", 1)]
    found = assign_shards(spark.createDataFrame(rows, schema)).toPandas()
    assert len(found) == 6 and found[found["doc_id"] < 3]["shard"].nunique() == 1
    assert all(sorted(shard["slot"]) == list(range(len(shard))) for _, shard in found.groupby("shard"))
