"""Language of a text, decided in two steps.

First the language family, then, inside the family, a vote of linear support
vector machines, one for each pair of its languages. The features are hashed
letter trigrams of the whole text, so closely related languages are told
apart by models that look at nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.llm.hot_keys import join_groups
from segmentary.llm.sampling import may_be_among
from segmentary.llm.staging import staged
from segmentary.llm.text_arrays import text_chunks
from segmentary.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 2048
# Texts the models are fitted on, at most, over all languages and for each.
MAX_TEXTS = 8_000
MAX_TEXTS_EACH = 1_500
# Below this score the pipeline rejects a document.
LEAST_SCORE = 0.3

# Families by language code; a language not named here is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}

_FOLD = np.full(256, 0x20, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Linear models over trigram features; the last weight of each is its offset."""

    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    pairs: tuple[tuple[int, int, int], ...]
    pair_weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) for each row of features."""
        n = len(features)
        languages = np.array([code for family in self.families for code in family], dtype=object)
        if not len(languages):
            return np.full(n, UNDETERMINED, dtype=object), np.zeros(n)
        family_margin = features @ self.family_weights.T
        family = family_margin.argmax(axis=1)
        sure = _certainty(family_margin, family)
        home = np.array([f for f, codes in enumerate(self.families) for _ in codes])
        votes = np.where(home[None, :] == family[:, None], 0.0, -np.inf)
        margins = features @ self.pair_weights.T
        for (_, a, b), margin in zip(self.pairs, margins.T, strict=True):
            share = 1 / (1 + np.exp(-np.clip(4 * margin, -40, 40)))
            votes[:, a] += share
            votes[:, b] += 1 - share
        best = votes.argmax(axis=1)
        rivals = np.array([len(codes) - 1 for codes in self.families])[family]
        return languages[best], sure * np.where(rivals > 0, votes[np.arange(n), best] / np.maximum(rivals, 1), 1.0)


def _certainty(margins: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    if margins.shape[1] == 1:
        return np.ones(len(margins))
    rest = margins.copy()
    rest[np.arange(len(margins)), chosen] = -np.inf
    return 1 / (1 + np.exp(-np.clip(2 * (margins[np.arange(len(margins)), chosen] - rest.max(axis=1)), -40, 40)))


def trigram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit-length trigram features of whole texts (last column 1), and which texts hold a letter."""
    features, lettered = [np.zeros((0, BUCKETS + 1), np.float32)], [np.zeros(0, bool)]
    for first, data, offsets in text_chunks(column):
        n = len(offsets) - 1
        of = np.repeat(np.arange(n), np.diff(offsets))
        folded = _FOLD[data]
        counts = np.zeros((n, BUCKETS), np.float32)
        if len(data) > 2:
            a, b, c = folded[:-2], folded[1:-1], folded[2:]
            whole = (of[:-2] == of[2:]) & ((a != 0x20) | (b != 0x20)) & ((b != 0x20) | (c != 0x20))
            gram = ((a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B) + c * np.uint32(0xC2B2AE35)) >> np.uint32(7)) % np.uint32(BUCKETS)
            counts = np.bincount(of[:-2][whole] * BUCKETS + gram[whole], minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)
        counts = np.sqrt(counts)
        counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
        features.append(np.column_stack([counts, np.ones(n, np.float32)]))
        ascii_letter = (folded >= 97) & (folded < 123)
        has = np.bincount(of[ascii_letter], minlength=n) > 0
        wide = np.bincount(of[data >= 128], minlength=n) > 0
        for i in np.flatnonzero(~has & wide):
            has[i] = any(map(str.isalpha, column[first + int(i)].as_py()))
        lettered.append(has)
    return np.vstack(features), np.concatenate(lettered)


def fit_margin(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, classes weighted alike, by accelerated gradient steps."""
    weight = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * 2.0 + penalty)  # rows have squared length 2
    for t in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead)) * weight * sign
        new = ahead + rate * (2 * (slack @ x) - penalty * ahead)
        ahead, w = new + t / (t + 3) * (new - w), new
    return w


def fit_languages(features: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit the family models and the pair models of each family with two or more languages."""
    seen = set(languages)
    named = [tuple(c for c in codes if c in seen) for codes in FAMILIES.values()]
    listed = {c for codes in FAMILIES.values() for c in codes}
    families = tuple([f for f in named if f] + [(c,) for c in sorted(seen - listed)])
    order = [c for f in families for c in f]
    family_weights = [fit_margin(features, np.where(np.isin(languages, f), 1.0, -1.0).astype(np.float32)) for f in families]
    pairs, pair_weights = [], []
    for f, codes in enumerate(families):
        for a, b in combinations(codes, 2):
            own = np.isin(languages, (a, b))
            pairs.append((f, order.index(a), order.index(b)))
            pair_weights.append(fit_margin(features[own], np.where(languages[own] == a, 1.0, -1.0).astype(np.float32)))
    width = features.shape[1]
    return LanguageModel(families, np.array(family_weights).reshape(-1, width), tuple(pairs), np.array(pair_weights, dtype=np.float32).reshape(-1, width))


def held_out(id_column: str):
    """Documents kept apart for measuring the model."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit on a sample of the labelled rows that are not held out, as many of each language where it has so many."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    ids = usable.select(F.col("doc_id").alias("_sample_id"), F.col("lang").alias("_sample_lang"), F.xxhash64("doc_id").alias("_draw"))
    counts = staged(ids.groupBy("_sample_lang").agg(F.count("*").alias("_rows")), "language-counts")
    ids = join_groups(ids, counts, ["_sample_lang"], "_rows").where(may_be_among(F.col("_draw"), MAX_TEXTS_EACH, F.col("_rows"))).drop("_rows")
    drawn = F.row_number().over(Window.partitionBy("_sample_lang").orderBy("_draw", "_sample_id"))
    sample = staged(ids.withColumn("_place", drawn).where(F.col("_place") <= MAX_TEXTS_EACH).orderBy("_place", "_draw", "_sample_lang").limit(MAX_TEXTS), "language-sample")
    texts = usable.select("doc_id", "lang", "text").join(
        F.broadcast(sample), (F.col("doc_id") == F.col("_sample_id")) & (F.col("lang") == F.col("_sample_lang"))).select("doc_id", "lang", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, lettered = trigram_features(batch.column(2))
            raw = pa.array([row.astype(np.float16).tobytes() for row in features], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), raw], ["doc_id", "lang", "features"]).filter(pa.array(lettered))

    rows = texts.mapInArrow(measure, "doc_id long, lang string, features binary").toPandas().sort_values(["doc_id", "lang", "features"])
    features = np.frombuffer(b"".join(rows["features"]), np.float16).reshape(-1, BUCKETS + 1).astype(np.float32)
    return fit_languages(features, rows["lang"].to_numpy(dtype=object))


def _judge(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    features, lettered = trigram_features(texts)
    languages, scores = model.predict(features)
    return np.where(lettered, languages, UNDETERMINED), np.where(lettered, scores, 0.0)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per row; a text that is null or has no letter is ``und`` with score 0."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                languages, scores = _judge(model, part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def keep_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose language the model tells with a score of at least :data:`LEAST_SCORE`."""
    schema, place = docs.schema, docs.columns.index("text")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                languages, scores = _judge(model, part.column(place))
                yield part.filter(pa.array((languages != UNDETERMINED) & (scores >= LEAST_SCORE)))

    return docs.mapInArrow(known, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of the folder."""
    docs = read_table(spark, folder, "documents")
    return predict_languages(docs, learn_languages(docs))
