"""Feature encoders for the household attribute snapshot.

Every encoder follows the same rules:

* **impute**: a null in ``age`` or ``length_of_residence`` becomes the mean of
  the column's non-null values (as a double, not rounded); an all-null column
  stays null.
* **ordinal**: an attribute with a declared order is coded by the 0-based
  position of its exact value; unlisted values and null get 0.
* **rank**: any other encoded column is coded by the dense rank of its value
  among the observed values, from 1, null first; numbers compare by value,
  text by code point. An imputed mean is a level of its own.
* **scale**: codes become (code - min) / (max - min) over the observed codes,
  0 when max = min.
* **scaled columns**: a numeric column may also become a feature itself,
  scaled by its own range; its nulls are filled first (by the mean where the
  column is imputed, else by 0), and its code is made from the filled values.
* **one-hot**: one 0/1 column per observed value of a nominal attribute,
  none dropped; the null level is always 0.

Statistics are gathered once by :class:`FeatureEncoder` and kept in a
:class:`FeatureModel`, so a later delivery can be encoded with the same
levels and ranges without refitting.

Plan at fit time: one grouped pass stacks every categorical and rank column
into (attribute, value) pairs and counts them; map-side combining leaves one
row per task and level, so a level held by a third of the rows costs no
more than a rare one. The counts are written once, and the means, ordinal
ranges and rank codes all come from them. Ranked levels stay in that
distributed table whatever their number: they are numbered by a
range-partitioned sort with an offset per partition. To encode rows, each task
looks their values up in the levels, in whole batches; only a ranked column
with very many levels is joined to them instead. One expression for all
features would be too long for the JVM to compile.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentary.operators.batched import BLOCK_COLUMNS, BLOCK_IDS, packed_block
from segmentary.sources.workspace import new_workspace

ID = "universal_id"

# Numeric attributes whose nulls are replaced by the column mean.
IMPUTE_COLUMNS = ("age", "length_of_residence")

# Nominal attributes expanded into one indicator per observed level.
ONE_HOT_COLUMNS = (
    "education_level",
    "household_composition",
    "occupation",
    "dwelling_type",
    "home_ownership",
    "marital_status",
)

# Columns whose name contains this text (ignoring case) are encoded too.
INTEREST_MARK = "_interest"

ENCODE_SUFFIX = "_encode"
ONEHOT_SUFFIX = "_onehot"
SCALE_SUFFIX = "_scale"

# Ranked columns with more levels than this are joined to them instead of looked up in every task.
LOOKUP_LEVELS = 100_000


# ---------------------------------------------------------------- single ops

def impute_mean(df: DataFrame, cols: Sequence[str] = IMPUTE_COLUMNS) -> DataFrame:
    """Replace nulls by the column mean (one aggregate pass for all columns)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(row[c]).cast("double")) for c in cols}
    )


def ordinal_code(col, order: Sequence[str]):
    """0-based position of the exact value in ``order``; 0 when unlisted or null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), col)
    return F.when(pos > 0, pos - 1).otherwise(F.lit(0)).cast("int")


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is computed once."""
    path = new_workspace(df.sparkSession, f"staging/{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running(rows: DataFrame, group: str, order: Sequence[str], value: str, total: Callable, join: Callable) -> DataFrame:
    """Add ``running``: ``total`` of ``value`` over the rows of a group up to this one, nulls first.

    Rows are dealt by range, totalled inside each range, and joined with the
    total of the ranges before; no task sorts a whole group.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    parts = _written(rows.repartitionByRange(F.col(group), *keys).withColumn("_part", F.spark_partition_id()), "ordered-levels")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(group, "_part").agg(total(value).alias("_total")).select(group, "_part", total("_total").over(earlier).alias("_before"))
    inside = Window.partitionBy(group, "_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.withColumn("running", total(value).over(inside)).join(before, [group, "_part"]).withColumn(
        "running", join(F.col("_before"), F.col("running"))).drop("_part", "_before")


def dense_ranks(levels: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``code`` to distinct levels: their place in the group, from 1, null first."""
    ranked = running(levels.withColumn("_one", F.lit(1)), group, order, "_one", F.sum, lambda before, here: F.coalesce(before, F.lit(0)) + here)
    return ranked.withColumn("code", F.col("running").cast("int")).drop("running", "_one")


def rank_levels(df: DataFrame, col: str) -> DataFrame:
    """(value, code): dense rank of the distinct values, null first."""
    return dense_ranks(df.select(col).distinct().withColumn("_all", F.lit(0)), "_all", [col]).select(col, "code")


def rank_encode(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    """Add the dense-rank code of ``col`` (null first, from 1)."""
    levels = _written(rank_levels(df, col), "ranked-levels").toDF("_lvl", out)
    return df.join(levels, df[col].eqNullSafe(levels["_lvl"]), "left").drop("_lvl")


def min_max_scale(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """(x - min) / (max - min) over non-null values; 0 everywhere when the
    range is not positive or the column is all null; otherwise null stays null."""
    out = out or col
    r = df.agg(F.min(F.col(col).cast("double")).alias("lo"), F.max(F.col(col).cast("double")).alias("hi")).first()
    return df.withColumn(out, scaled(F.col(col).cast("double"), r["lo"], r["hi"]))


def scaled(x, lo: float | None, hi: float | None):
    """Column ``x`` scaled by a fitted range; not clipped."""
    if lo is None or hi is None or not (hi - lo > 0):
        return F.lit(0.0)
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def zero_fill_scale(df: DataFrame, col: str) -> DataFrame:
    """Nulls become 0, then min-max scaling over all rows into ``<col>_scale``."""
    filled = df.withColumn("_zf", F.coalesce(F.col(col).cast("double"), F.lit(0.0)))
    return min_max_scale(filled, "_zf", col + SCALE_SUFFIX).drop("_zf")


# ------------------------------------------------------------ column naming

_UNSAFE = re.compile(r"[^A-Za-z0-9_]+")


def onehot_column_names(col: str, levels: Sequence[str | None]) -> list[str]:
    """Spark-safe, unique wide column names ``<col>_onehot_<level>``.

    Dots, spaces and other symbols become ``_``. A long value is cut, and a
    hash of the whole value follows, so its name is the same in every fit.
    Other names that collide, ignoring case, get a numeric suffix.
    """
    names, seen = [], set()
    for lv in levels:
        text = "None" if lv is None else (_UNSAFE.sub("_", lv).strip("_") or "blank")
        if len(text) > 48:
            text = f"{text[:40]}_{hashlib.md5(lv.encode()).hexdigest()[:12]}"
        base = f"{col}{ONEHOT_SUFFIX}_{text}"
        name, i = base, 2
        while name.lower() in seen:
            name, i = f"{base}_{i}", i + 1
        seen.add(name.lower())
        names.append(name)
    return names


def level_text(num: Column) -> Column:
    """A numeric level as text: whole numbers without a decimal point."""
    whole = (num == F.floor(num)) & (F.abs(num) < 1e16)
    return F.when(whole, num.cast("long").cast("string")).otherwise(num.cast("string"))


# -------------------------------------------------------------- the model

@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are imputed, ordinal, ranked, one-hot encoded and scaled."""

    id_col: str
    impute: tuple[str, ...]
    declared: dict[str, tuple[str, ...]]
    rank: tuple[str, ...]
    one_hot: tuple[str, ...]
    numeric: frozenset[str]
    scale: tuple[str, ...] = ()

    def filled(self, df: DataFrame) -> DataFrame:
        """``df`` with 0 for the nulls of scaled columns that no mean fills."""
        fill = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in self.scale if c not in self.impute}
        return df.withColumns(fill) if fill else df

    @property
    def encoded(self) -> tuple[str, ...]:
        return tuple(self.impute) + tuple(c for c in self.declared if c not in self.impute) + tuple(
            c for c in self.rank if c not in self.impute and c not in self.declared
        )

    @classmethod
    def for_table(cls, df: DataFrame, declared: dict[str, Sequence[str]], id_col: str = ID,
                  impute: Sequence[str] = IMPUTE_COLUMNS,
                  one_hot: Sequence[str] = ONE_HOT_COLUMNS, scale: Sequence[str] = ()) -> "FeatureSpec":
        cols = df.columns
        decl = {c: tuple(declared[c]) for c in cols if c in declared}
        interest = [c for c in cols if INTEREST_MARK in c.lower()]
        rank = tuple(c for c in list(impute) + interest if c not in decl)
        numeric = frozenset(
            f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)
        )
        return cls(id_col, tuple(impute), decl, rank, tuple(c for c in one_hot if c in cols), numeric, tuple(scale))


def declared_orders(level_orders: DataFrame) -> dict[str, tuple[str, ...]]:
    """{attribute: levels by position} from a (attribute, position, level) table."""
    rows = level_orders.dropDuplicates(["attribute", "position"]).collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["attribute"], []).append((int(r["position"]), r["level"]))
    return {a: tuple(lv for _, lv in sorted(v)) for a, v in out.items()}


def stack_levels(df: DataFrame, text_cols: Sequence[str], num_cols: Sequence[str]) -> DataFrame:
    """(attribute, num, text) pairs of every listed column, one per row and column."""
    items = [F.struct(F.lit(c).alias("attribute"), F.lit(None).cast("double").alias("num"),
                      F.col(c).cast("string").alias("text")) for c in text_cols]
    items += [F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("num"),
                       F.lit(None).cast("string").alias("text")) for c in num_cols]
    return df.select(F.explode(F.array(*items)).alias("_l")).select("_l.*")


def level_counts(df: DataFrame, text_cols: Sequence[str], num_cols: Sequence[str] = ()) -> DataFrame:
    """(attribute, num, text, n): rows per observed value of each column."""
    return stack_levels(df, text_cols, num_cols).groupBy("attribute", "num", "text").agg(
        F.count(F.lit(1)).alias("n")
    )


def nominal_levels(counts: DataFrame, cols: Sequence[str]) -> dict[str, list[str | None]]:
    """The observed levels of each one-hot column, null first."""
    found: dict[str, list[str | None]] = {c: [] for c in cols}
    for r in counts.where(F.col("attribute").isin(*cols)).select("attribute", "text").collect():
        found[r["attribute"]].append(r["text"])
    return {c: sorted(levels, key=_sort_key) for c, levels in found.items()}


def text_at(texts: Sequence[str | None], place: str) -> Column:
    """The text at the place, from 0, that a column names."""
    return F.get(F.array(*[F.lit(t).cast("string") for t in texts]), F.col(place))


def level_places(levels: dict[str, list[str | None]]) -> tuple[dict[str, Column], list[tuple[str, str | None, Column]]]:
    """Where the value of each column stands among its levels, and a test of that place for every (column, level).

    Select the first as columns, then apply the tests: a row's text is looked
    up once for each column, and its many indicators only compare numbers.
    """
    places, tests = {}, []
    for c, found in levels.items():
        known = [lv for lv in found if lv is not None]
        places[f"_at_{c}"] = F.array_position(F.array(*[F.lit(lv) for lv in known]).cast("array<string>"), F.col(c).cast("string"))
        tests += [(c, lv, F.lit(False) if lv is None else F.col(f"_at_{c}") == known.index(lv) + 1) for lv in found]
    return places, tests


@dataclass
class FeatureModel:
    """Statistics learned from one snapshot, applied to any later one.

    ``ordinal_levels`` and ``rank_levels`` hold (attribute, num, text, code)
    per observed level, as tables in the shared folder.
    """

    spec: FeatureSpec
    means: dict[str, float | None]
    ordinal_range: dict[str, tuple[int, int]]
    ordinal_levels: DataFrame
    rank_range: dict[str, tuple[int, int]]
    rank_levels: DataFrame
    onehot_levels: dict[str, list[str | None]]
    scale_range: dict[str, tuple[float | None, float | None]]

    # -- wide output
    def onehot_columns(self) -> list[tuple[str, str, str | None]]:
        """(wide column name, feature name, level) for every one-hot feature."""
        out = []
        for c in self.spec.one_hot:
            levels = self.onehot_levels[c]
            for name, lv in zip(onehot_column_names(c, levels), levels):
                out.append((name, c + ONEHOT_SUFFIX, lv))
        return out

    def encoded_columns(self) -> list[str]:
        return [c + ENCODE_SUFFIX for c in self.spec.encoded]

    def feature_catalog(self) -> list[tuple[str, str, str | None]]:
        """(wide column, feature, level) of every output feature, in order."""
        return [(c + ENCODE_SUFFIX, c + ENCODE_SUFFIX, None) for c in self.spec.encoded] + [
            (c + SCALE_SUFFIX, c + SCALE_SUFFIX, None) for c in self.spec.scale] + self.onehot_columns()

    def _is_numeric(self, col: str) -> bool:
        return col in self.spec.numeric or col in self.spec.impute

    def _codes_for(self, df: DataFrame, cols: list[str]) -> DataFrame:
        """Codes of the fitted levels and of every value in ``df``.

        A fitted level keeps its code; an unseen value takes the code of the
        greatest fitted level not above it (1 when none is).
        """
        values = df.select(*[self._rank_input(c).alias(c) for c in cols])
        seen = level_counts(values, [c for c in cols if not self._is_numeric(c)], [c for c in cols if self._is_numeric(c)])
        both = self.rank_levels.unionByName(seen.select("attribute", "num", "text", F.lit(None).cast("int").alias("code")))
        both = both.groupBy("attribute", "num", "text").agg(F.max("code").alias("code"))
        carried = running(both, "attribute", ["num", "text"], "code", F.max, F.greatest)
        return _written(carried.select("attribute", "num", "text", F.coalesce("running", F.lit(1)).alias("code")), "resolved-levels")

    def _rank_input(self, col: str):
        c = F.col(col)
        if col in self.spec.impute:
            m = self.means.get(col)
            return F.coalesce(c.cast("double"), F.lit(m).cast("double"))
        return c.cast("double") if col in self.spec.numeric else c.cast("string")

    def _lookups(self, cols: Sequence[str]) -> dict[str, tuple[list, list[float]]]:
        """The known levels of each ranked column in order, and the scaled code below them and at each of them."""
        found: dict[str, list] = {c: [] for c in cols}
        for r in self.rank_levels.where(F.col("attribute").isin(*cols)).collect() if cols else []:
            level = r["num"] if self._is_numeric(r["attribute"]) else r["text"]
            if level is not None:
                found[r["attribute"]].append((r["code"], level))
        return {c: ([lv for _, lv in sorted(levels)], [_scaled_code(code, *self.rank_range[c]) for code in (1, *sorted(code for code, _ in levels))])
                for c, levels in found.items()}

    def transform(self, df: DataFrame, exact: bool = False) -> DataFrame:
        """Wide features: id, ``<col>_encode`` columns, scaled columns, one-hot columns.

        ``exact=True`` asserts every value was seen at fit time (the fit
        snapshot itself) and skips resolving unseen values where levels are joined.
        """
        import pyarrow as pa

        rows, code = self._coded(df, exact)
        numbers, nominal = self._number_columns(), self.spec.one_hot
        names = [self.spec.id_col, *numbers, *[f"_at_{c}" for c in nominal]]

        def kernel(batches):
            for batch in batches:
                found, places = code(batch)
                yield pa.RecordBatch.from_arrays([batch.column(0), *[found[n] for n in numbers], *[pa.array(places[c], pa.int32()) for c in nominal]], names=names)

        schema = T.StructType([rows.schema[self.spec.id_col], *[T.StructField(n, T.DoubleType()) for n in numbers],
                               *[T.StructField(f"_at_{c}", T.IntegerType()) for c in nominal]])
        # A row's few places cross from the tasks' Python to Spark, not its many indicators.
        indicators = [F.when(F.col(f"_at_{c}") == i, 1.0).otherwise(0.0).alias(name)
                      for c in nominal for i, name in enumerate(onehot_column_names(c, self.onehot_levels[c]))]
        return rows.mapInArrow(kernel, schema).select(self.spec.id_col, *numbers, *indicators)

    def packed(self, df: DataFrame, exact: bool = False) -> DataFrame:
        """The rows of :meth:`transform` as packed blocks with ids, for fits and labels that read all features of a row."""
        import numpy as np
        import pyarrow as pa

        rows, code = self._coded(df, exact)
        numbers, sizes = self._number_columns(), [(c, len(self.onehot_levels[c])) for c in self.spec.one_hot]
        d, names, pack = len(self.feature_columns()), [*BLOCK_COLUMNS, BLOCK_IDS], packed_block

        def kernel(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                found, places = code(batch)
                values, row = np.zeros((d, batch.num_rows)), len(numbers)
                for i, name in enumerate(numbers):
                    values[i] = found[name].to_numpy(zero_copy_only=False)
                for c, size in sizes:
                    known = np.flatnonzero(places[c] >= 0)
                    values[row + places[c][known], known] = 1.0
                    row += size
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([*pack(values), ids], names=names)

        schema = T.StructType([T.StructField(BLOCK_COLUMNS[0], T.IntegerType()), T.StructField(BLOCK_COLUMNS[1], T.BinaryType()),
                               T.StructField(BLOCK_IDS, T.ArrayType(rows.schema[self.spec.id_col].dataType))])
        return rows.mapInArrow(kernel, schema)

    def feature_columns(self) -> list[str]:
        """The wide columns of all features, in order."""
        return [name for name, _, _ in self.feature_catalog()]

    def _number_columns(self) -> list[str]:
        """The wide columns before the indicators."""
        return self.encoded_columns() + [c + SCALE_SUFFIX for c in self.spec.scale]

    def _coded(self, df: DataFrame, exact: bool) -> tuple[DataFrame, Callable]:
        """What the tasks need of every row, and a function that codes a batch of it.

        The tasks look values up in the fitted levels, batch by batch. Only a
        ranked column with more than ``LOOKUP_LEVELS`` levels is joined to them.
        """
        spec = self.spec
        df = out = spec.filled(df)
        ranked = [c for c in spec.encoded if c not in spec.declared]
        joined = [c for c in ranked if self.rank_range[c][1] > LOOKUP_LEVELS]
        codes = self.rank_levels if exact or not joined else self._codes_for(df, joined)
        for i, c in enumerate(joined):
            value = F.col("num" if self._is_numeric(c) else "text")
            m = codes.where(F.col("attribute") == c).select(value.alias(f"_v{i}"), scaled(F.col("code"), *self.rank_range[c]).alias(f"_s{i}"))
            out = out.join(m, self._rank_input(c).eqNullSafe(F.col(f"_v{i}")), "left")

        lookups = self._lookups([c for c in ranked if c not in joined])
        numbers = [c for c in lookups if self._is_numeric(c)]
        texts = list(dict.fromkeys([*spec.declared, *(c for c in lookups if c not in numbers), *spec.one_hot]))
        ready = {c + ENCODE_SUFFIX: F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) for i, c in enumerate(joined)}
        ready |= {c + SCALE_SUFFIX: scaled(_scale_input(c, self.means), *self.scale_range[c]) for c in spec.scale}
        rows = out.select(F.col(spec.id_col), *[F.col(c).cast("string").alias(f"_text_{c}") for c in texts],
                          *[self._rank_input(c).alias(f"_number_{c}") for c in numbers], *[x.alias(name) for name, x in ready.items()])

        # The first of equal declared levels counts.
        positions = {c: {lv: _scaled_code(i, *self.ordinal_range[c]) for i, lv in reversed(list(enumerate(order)))} for c, order in spec.declared.items()}
        unlisted = {c: _scaled_code(0, *self.ordinal_range[c]) for c in spec.declared}
        encoded = [(c, c + ENCODE_SUFFIX) for c in spec.encoded if c not in joined]
        return rows, _batch_coder(texts, positions, unlisted, lookups, numbers, encoded, {c: self.onehot_levels[c] for c in spec.one_hot})

    def to_long(self, wide: DataFrame) -> DataFrame:
        """(id, feature, level, value) rows of a wide feature table."""
        names, features, levels = zip(*self.feature_catalog(), strict=True)
        # Only the values are taken apart for every row; what they are called follows from their place.
        values = wide.select(self.spec.id_col, F.array(*[F.col(n).cast("double") for n in names]).alias("_values"))
        placed = values.select(self.spec.id_col, F.posexplode("_values").alias("_place", "value"))
        return placed.select(self.spec.id_col, text_at(features, "_place").alias("feature"), text_at(levels, "_place").alias("level"), "value")

    def statistics(self, spark: SparkSession) -> DataFrame:
        """The fitted statistics as a table (attribute, kind, level, code, scaled, mean)."""
        ranges = [(a, "ordinal", lo, hi, self.means.get(a)) for a, (lo, hi) in self.ordinal_range.items()]
        ranges += [(a, "rank", lo, hi, self.means.get(a)) for a, (lo, hi) in self.rank_range.items()]
        ranges = spark.createDataFrame(ranges, "attribute string, kind string, lo int, hi int, mean double")
        levels = self.ordinal_levels.withColumn("kind", F.lit("ordinal")).unionByName(self.rank_levels.withColumn("kind", F.lit("rank")))
        span = F.col("hi") - F.col("lo")
        coded = levels.join(ranges, ["attribute", "kind"]).select(
            "attribute", "kind", F.when(F.col("num").isNotNull(), level_text(F.col("num"))).otherwise(F.col("text")).alias("level"), "code",
            F.when(span > 0, (F.col("code") - F.col("lo")) / span).otherwise(0.0).alias("scaled"), "mean")
        one_hot = [(a, "onehot", lv, None, None, None) for a in self.spec.one_hot for lv in self.onehot_levels[a]]
        return coded.union(spark.createDataFrame(one_hot, "attribute string, kind string, level string, code int, scaled double, mean double"))


def _scaled_code(code: int, lo: int, hi: int) -> float:
    """What :func:`scaled` gives for one code."""
    return (float(code) - float(lo)) / float(hi - lo) if hi > lo else 0.0


def _batch_coder(texts: list[str], positions: dict, unlisted: dict, lookups: dict, numbers: list[str], encoded: list[tuple[str, str]],
                 onehot_levels: dict) -> Callable:
    """A function from a batch of (id, texts, numbers, finished features) to its columns with all coded features,
    and the place of each nominal value among its levels (-1 for null and unknown ones)."""
    def code(batch):
        from bisect import bisect_right

        import numpy as np
        import pyarrow as pa

        def code_of(c, text):
            if c in positions:
                return positions[c].get(text, unlisted[c])
            levels, values = lookups[c]
            return values[0 if text is None else bisect_right(levels, text)]

        found = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        # Each different text of a batch is looked up once.
        seen = {}
        for c in texts:
            column = found[f"_text_{c}"].dictionary_encode()
            seen[c] = [*column.dictionary.to_pylist(), None], column.indices.fill_null(len(column.dictionary)).to_numpy(zero_copy_only=False)
        for c, name in encoded:
            if c in numbers:
                levels, values = lookups[c]
                column = found[f"_number_{c}"]
                at = np.searchsorted(np.array(levels, dtype=np.float64), column.fill_null(0.0).to_numpy(zero_copy_only=False), side="right")
                at[column.is_null().to_numpy(zero_copy_only=False)] = 0
                found[name] = pa.array(np.array(values)[at])
            else:
                different, at = seen[c]
                found[name] = pa.array(np.array([code_of(c, text) for text in different])[at])
        places = {}
        for c, levels in onehot_levels.items():
            different, at = seen[c]
            known = {lv: i for i, lv in enumerate(levels) if lv is not None}
            places[c] = np.array([known.get(text, -1) for text in different])[at]
        return found, places

    return code


def _scale_input(col: str, means: dict[str, float | None]) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(means.get(col)).cast("double"), F.lit(0.0))


def _sort_key(v):
    return (v is not None, v)


@dataclass(frozen=True)
class FeatureEncoder:
    spec: FeatureSpec

    def fit(self, snapshot: DataFrame) -> FeatureModel:
        """Gather every statistic from one grouped pass over the snapshot."""
        spec = self.spec
        snapshot = spec.filled(snapshot)
        text_cols = sorted(set(spec.declared) | set(spec.one_hot) |
                           {c for c in spec.rank if c not in spec.numeric and c not in spec.impute})
        num_cols = [c for c in spec.rank if c in spec.numeric or c in spec.impute]
        counts = _written(level_counts(snapshot, text_cols, num_cols), "level-counts")
        spark = snapshot.sparkSession

        means: dict[str, float | None] = dict.fromkeys(spec.impute)
        known = counts.where(F.col("attribute").isin(*spec.impute) & F.col("num").isNotNull())
        for r in known.groupBy("attribute").agg((F.sum(F.col("num") * F.col("n")) / F.sum("n")).alias("mean")).collect():
            means[r["attribute"]] = r["mean"]

        orders = spark.createDataFrame([(a, lv, i) for a, order in spec.declared.items() for i, lv in reversed(list(enumerate(order)))],
                                       "attribute string, text string, code int").groupBy("attribute", "text").agg(F.min("code").alias("code"))
        ordinal = counts.where(F.col("attribute").isin(*spec.declared)).join(orders, ["attribute", "text"], "left").select(
            "attribute", "num", "text", F.coalesce("code", F.lit(0)).alias("code"))

        ranked = [c for c in spec.encoded if c not in spec.declared]
        value = F.col("num")
        for c in spec.impute:
            value = F.when((F.col("attribute") == c) & F.col("num").isNull(), F.lit(means[c]).cast("double")).otherwise(value)
        levels = counts.where(F.col("attribute").isin(*ranked)).select("attribute", value.alias("num"), "text").distinct()
        levels = _written(dense_ranks(levels, "attribute", ["num", "text"]), "ranked-levels")
        ranges = dict.fromkeys(spec.scale, (None, None))
        if spec.scale:
            row = snapshot.agg(*[f(_scale_input(c, means)) for c in spec.scale for f in (F.min, F.max)]).first()
            ranges = {c: (row[2 * i], row[2 * i + 1]) for i, c in enumerate(spec.scale)}
        return FeatureModel(spec, means, _code_ranges(ordinal, spec.declared, 0), ordinal, _code_ranges(levels, ranked, 1), levels,
                            nominal_levels(counts, spec.one_hot), ranges)


def _code_ranges(levels: DataFrame, cols: Sequence[str], empty: int) -> dict[str, tuple[int, int]]:
    """Least and greatest code of each column; ``empty`` twice for one without levels."""
    found = {r["attribute"]: (r["lo"], r["hi"]) for r in levels.groupBy("attribute").agg(F.min("code").alias("lo"), F.max("code").alias("hi")).collect()}
    return {c: found.get(c, (empty, empty)) for c in cols}
