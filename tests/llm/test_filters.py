"""Held-out accuracy of the models, and line templates on hand-made lines."""

import os
import random
import re

import numpy as np
import pandas as pd

from segmentary.llm.language import document_languages
from segmentary.llm.line_templates import drop_recurring_lines, keep_own_text
from segmentary.llm.quality import document_quality


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > 0.95
    assert held["score"].between(0, 1).all()


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").toPandas()
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97


def test_text_without_letters_is_undetermined(spark, odd_docs):
    from segmentary.llm.language import learn_languages, predict_languages

    found = {r["doc_id"]: r for r in predict_languages(odd_docs, learn_languages(odd_docs)).collect()}
    assert {found[i]["lang_pred"] for i in (4, 5, 6, 10)} == {"und"}
    assert found[1]["lang_pred"] == "en"


def test_recurring_lines_stay_in_the_first_document_only(spark):
    own = ["", "A heron stood in the shallows all morning", "Bread was dear that winter, and coal dearer", "Nobody heard the second bell", "They walked home along the canal, talking"]
    rows = [(i, f"Page {i} of 90 of the yearly report to the members of our society\n{own[i]}\nSold by the shop of {name} in the market square at noon today\nPage {i} of 90")
            for i, name in enumerate(["Ann", "Bob", "Cy", "Dee"], 1)]
    shared = "Two documents share this line and only the first of them keeps it"
    rows += [(5, shared), (6, shared + "\nThe ferry left without them")]
    found = {r["doc_id"]: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["text"] == rows[0][1] and found[1]["dropped_lines"] == 0
    for i in (2, 3, 4):
        assert found[i]["text"] == own[i] + f"\nPage {i} of 90"
        assert found[i]["dropped_lines"] == 2
    assert found[5]["text"] == shared and found[6]["text"] == "The ferry left without them"


def test_a_leaf_holds_several_templates_among_unrelated_lines(spark):
    word = lambda i, at: "".join(chr(97 + (i * 7 + at * 5 + k * (i + 3)) % 26) for k in range(5)) + chr(97 + i % 26) + chr(97 + i // 26)
    sold = [f"All of the bread is sold by {word(i, 0)} at the old market" for i in range(6)]
    lent = [f"All of the books are lent for {word(i, 1)} weeks to any reader" for i in range(6)]
    other = ["All of the " + " ".join(word(i, at) for at in range(9)) for i in range(60)]
    lines = sold + lent + other
    assert {len(line.split()) for line in lines} == {12}
    found = {r["doc_id"]: r["dropped_lines"] for r in drop_recurring_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    assert sorted(i for i in found if found[i]) == [*range(1, 6), *range(7, 12)]


def test_line_dedup_uses_no_python(spark, odd_docs):
    plan = drop_recurring_lines(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_sentences_that_begin_alike_stay(spark):
    texts = ["He went to the shop", "He went to the park", "He went to the war", "It was a good day", "It was a good idea", "Paris has 2 million people", "Paris has 9 million people"]
    found = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(enumerate(texts))


def _same_template(a, b):
    """Word for word alike, or one of five parts after the third word differs and ten words or more are constant."""
    if a == b:
        return True
    a, b = (re.sub("[0-9]+", "0", line).split(" ") for line in (a, b))
    n = len(a)
    cuts = [3 + i * (n - 3) // 5 for i in range(6)]
    return n == len(b) and a[:3] == b[:3] and any(a[: cuts[i]] == b[: cuts[i]] and a[cuts[i + 1] :] == b[cuts[i + 1] :] and n - cuts[i + 1] + cuts[i] >= 10 for i in range(5))


def test_recurring_lines_match_brute_force(spark):
    draw = random.Random(12)
    frames = [[draw.choice("abcd") * 2 for _ in range(n)] for n in (1, 2, 9, 10, 11, 12, 14, 18, 25, 40) for _ in range(3)]
    texts = []
    for _ in range(150):
        lines = []
        for _ in range(draw.randrange(1, 6)):
            words = list(draw.choice(frames))
            for _ in range(draw.choice([0, 1, 1, 2])):
                words[draw.randrange(len(words))] = draw.choice(["x", "y", "17", "4", "zz"])
            lines.append(draw.choice(["", "", " "]) + " ".join(words))
        texts.append("\n".join(lines + [""]))
    want = {}
    for i, text in enumerate(texts):
        earlier = [other.strip() for t in texts[:i] for other in t.split("\n") if other]
        want[i] = "\n".join(line for line in text.split("\n") if not line or not any(_same_template(line.strip(), other) for other in earlier))
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    assert found == want
    assert 100 < sum(want[i] != texts[i] for i in want) < 150


def test_copies_leave_no_fragments(spark):
    """A copy with three changed words goes as a whole, a document with lines of its own stays."""
    draw = random.Random(6)
    lines = [" ".join(f"w{draw.randrange(5000)}" for _ in range(9)) for _ in range(30)]
    copy = [line + " new" if i in (3, 14, 25) else line for i, line in enumerate(lines)]
    mixed = lines[:5] + [f"line {i} is written here for the first time" for i in range(5)]
    rows = [(1, "\n".join(lines), 5), (2, "\n".join(copy), 5), (3, "\n".join(mixed), 5), (4, None, 5), (5, "", 5)]
    kept = keep_own_text(spark.createDataFrame(rows, "doc_id long, text string, dropped_lines int"))
    assert kept.columns == ["doc_id", "text", "dropped_lines"]
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: rows[0][1], 3: "\n".join(mixed[5:]), 4: None, 5: ""}


def test_every_marked_document_counts_in_the_quality_model(spark):
    from segmentary.llm.quality import WIDTH, fit_pairs

    # Made-up measures: the first tells good from bad, the second tells nothing.
    rng = np.random.default_rng(5)
    good = rng.random(60_000) < 0.5
    x = np.zeros((len(good), WIDTH))
    x[:, 0] = good + rng.normal(0, 1, len(good))
    x[:, 1] = rng.random(len(good)) < 0.2
    marked = spark.createDataFrame(pd.DataFrame({"good": good, "measures": [v.tobytes() for v in x]}), "good boolean, measures binary").repartition(5)
    model = fit_pairs(marked)
    assert np.allclose(model.mean, x.mean(axis=0)) and np.allclose(model.scale[:2], x.std(axis=0)[:2])
    # Two normal distributions one apart: the log odds of a pair grow by one per unit.
    assert abs(model.weights[0] / model.scale[0] - 1) < 0.03 and abs(model.weights[1]) < 0.03
    assert abs(((good == (model.scores(x) >= 0.7)).mean()) - 0.69) < 0.01
