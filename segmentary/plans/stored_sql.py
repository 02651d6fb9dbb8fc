"""Reference results of the stored-model jobs, as DuckDB SQL.

Each constant states what one job of :mod:`segmentary.plans.stored` returns,
over the stored tables registered as views under their own names. They
compute the same rules the slow, obvious way -- a cross join of rows and
centroids and a window rank -- and serve as the tests' oracle.
"""

from __future__ import annotations

# The 20 feature columns of the stored feature table, in stored order.
STORED_FEATURES = (
    "age_encode", "length_of_residence_encode", "estimated_household_income_encode",
    "home_mkt_val_encode", "number_of_children_encode", "child_present_encode",
    "education_level_encode", "home_pool_encode", "senior_adult_in_hh_encode",
    "uses_credit_card_encode", "home_office_encode", "golf_interest_encode",
    "travel_interest_encode", "mortgage_interest_rate_encode",
    "education_level_onehot_COLLEGE", "education_level_onehot_HIGH_SCHOOL",
    "dwelling_type_onehot_SINGLE_FAMILY", "home_ownership_onehot_OWNER",
    "marital_status_onehot_MARRIED", "marital_status_onehot_SINGLE",
)


def _fold(terms):
    out = terms[0]
    for t in terms[1:]:
        out = f"({out} + {t})"
    return out


def metric_sql(metric: str, l: str = "v", r: str = "w", feats=STORED_FEATURES) -> str:
    x = [f"{l}.{f}" for f in feats]
    w = [f"{r}.{f}" for f in feats]
    if metric in ("sqeuclidean", "euclidean"):
        s = _fold([f"(({a} - {b}) * ({a} - {b}))" for a, b in zip(x, w)])
        return s if metric == "sqeuclidean" else f"sqrt({s})"
    if metric == "manhattan":
        return _fold([f"abs({a} - {b})" for a, b in zip(x, w)])
    if metric == "chebyshev":
        return f"greatest({', '.join(f'abs({a} - {b})' for a, b in zip(x, w))})"
    dot = _fold([f"({a} * {b})" for a, b in zip(x, w)])
    nx = f"sqrt({_fold([f'({a} * {a})' for a in x])})"
    nw = f"sqrt({_fold([f'({b} * {b})' for b in w])})"
    return f"(1.0 - ({dot} / (({nx} * {nw}) + 1e-08)))"


def _bad(feats=STORED_FEATURES) -> str:
    return " OR ".join(f"({c} IS NULL OR isnan({c}) OR isinf({c}))" for c in feats)


VALID_SQL = f"""
d AS (SELECT DISTINCT * FROM segment_features),
c AS (SELECT *, count(*) OVER (PARTITION BY universal_id) AS n_ FROM d),
v AS (SELECT * EXCLUDE (n_) FROM c WHERE n_ = 1 AND NOT ({_bad()}))"""

RUNS_SQL = """
p AS (SELECT DISTINCT run_id, status, json_extract_string(param, '$.model_name') AS model_name,
             json_extract_string(param, '$.activation_distance') AS act FROM segment_runs)"""


def _centroids(run_filter: str) -> str:
    return f"""
rr AS ({run_filter}),
w AS (SELECT DISTINCT ON (cluster_id) * FROM segment_centroids WHERE run_id = (SELECT run_id FROM rr))"""


ANY_RUN = "SELECT min(run_id) AS run_id FROM segment_centroids"


def _finished(kind: str | None) -> str:
    cond = "" if kind is None else f" AND p.model_name = '{kind}'"
    return (f"SELECT min(run_id) AS run_id FROM segment_centroids WHERE run_id IN "
            f"(SELECT run_id FROM p WHERE p.status = 'finished'{cond})")


def _own_metric_sql() -> str:
    return (f"CASE WHEN (SELECT model_name FROM p WHERE run_id = (SELECT run_id FROM rr)) = 'som' THEN "
            f"CASE (SELECT act FROM p WHERE run_id = (SELECT run_id FROM rr)) "
            f"WHEN 'cosine' THEN {metric_sql('cosine')} WHEN 'manhattan' THEN {metric_sql('manhattan')} "
            f"WHEN 'chebyshev' THEN {metric_sql('chebyshev')} ELSE {metric_sql('euclidean')} END "
            f"ELSE {metric_sql('euclidean')} END")


def _pairs(metric: str) -> str:
    return (f"WITH {VALID_SQL},{_centroids(ANY_RUN)}\n"
            f"SELECT v.universal_id, w.cluster_id, {metric_sql(metric)} AS distance FROM v CROSS JOIN w")


DISTANCE_SQEUCLIDEAN_SQL = _pairs("sqeuclidean")
DISTANCE_EUCLIDEAN_SQL = _pairs("euclidean")
DISTANCE_COSINE_SQL = _pairs("cosine")
DISTANCE_MANHATTAN_SQL = _pairs("manhattan")
DISTANCE_CHEBYSHEV_SQL = _pairs("chebyshev")

RANKED_DISTANCES_SQL = f"""WITH {VALID_SQL},{_centroids(ANY_RUN)},
dd AS (SELECT v.universal_id, w.cluster_id, {metric_sql('euclidean')} AS distance FROM v CROSS JOIN w)
SELECT universal_id, cluster_id, distance,
       CAST(row_number() OVER (PARTITION BY universal_id ORDER BY distance, cluster_id) AS INTEGER) AS r
FROM dd"""

CENTROID_DISTANCES_SQL = f"""WITH {_centroids(ANY_RUN)[1:]},
dd AS (SELECT v.cluster_id AS left_cluster_id, w.cluster_id AS right_cluster_id,
              {metric_sql('euclidean')} AS distance FROM w AS v CROSS JOIN w)
SELECT left_cluster_id, right_cluster_id, distance,
       CAST(row_number() OVER (PARTITION BY left_cluster_id ORDER BY distance, right_cluster_id) AS INTEGER) AS r
FROM dd"""


def _ranked_own(kind: str | None) -> str:
    return f"""WITH {VALID_SQL},{RUNS_SQL},{_centroids(_finished(kind))},
dd AS (SELECT v.universal_id, w.cluster_id, {_own_metric_sql()} AS distance FROM v CROSS JOIN w),
rk AS (SELECT *, row_number() OVER (PARTITION BY universal_id ORDER BY distance, cluster_id) AS r FROM dd)"""


NEAREST_TWO_SQL = _ranked_own(None) + """
SELECT universal_id,
       max(CASE WHEN r = 1 THEN cluster_id END) AS first_id, max(CASE WHEN r = 1 THEN distance END) AS a,
       max(CASE WHEN r = 2 THEN cluster_id END) AS second_id, max(CASE WHEN r = 2 THEN distance END) AS b
FROM rk GROUP BY universal_id"""

SILHOUETTE_SQL = _ranked_own(None) + """,
two AS (SELECT universal_id, max(CASE WHEN r = 1 THEN distance END) AS a,
               max(CASE WHEN r = 2 THEN distance END) AS b FROM rk GROUP BY universal_id)
SELECT (SELECT run_id FROM rr) AS run_id,
       avg(CASE WHEN b IS NULL THEN NULL WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS score,
       count(*) AS n_rows
FROM two"""

SILHOUETTE_BY_CLUSTER_SQL = _ranked_own(None) + """,
own AS (SELECT universal_id, cluster_id AS own_id FROM rk WHERE r = 1),
m AS (SELECT own.own_id, rk.cluster_id, avg(rk.distance) AS md, count(*) AS n
      FROM rk JOIN own USING (universal_id) GROUP BY own.own_id, rk.cluster_id),
agg AS (SELECT own_id AS cluster_id, max(n) AS n,
               max(CASE WHEN cluster_id = own_id THEN md END) AS a,
               min(CASE WHEN cluster_id <> own_id THEN md END) AS b FROM m GROUP BY own_id)
SELECT cluster_id, n, a, b,
       CASE WHEN b IS NULL THEN NULL WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
FROM agg"""


def _assign(kind: str, metric_expr: str) -> str:
    return f"""WITH {VALID_SQL},{RUNS_SQL},{_centroids(_finished(kind))},
dd AS (SELECT v.universal_id, w.cluster_id, {metric_expr} AS distance FROM v CROSS JOIN w),
rk AS (SELECT *, row_number() OVER (PARTITION BY universal_id ORDER BY distance, cluster_id) AS r FROM dd)"""


KMEANS_ASSIGN_SQL = _assign("kmeans", metric_sql("sqeuclidean")) + """
SELECT universal_id, cluster_id FROM rk WHERE r = 1"""

CLUSTER_SIZES_SQL = _assign("kmeans", metric_sql("sqeuclidean")) + """
SELECT cluster_id, count(*) AS n FROM rk WHERE r = 1 GROUP BY cluster_id"""

KMEANS_UPDATE_SQL = _assign("kmeans", metric_sql("sqeuclidean")) + f""",
mv AS (SELECT rk.cluster_id, {', '.join(f'avg(v.{f}) AS {f}' for f in STORED_FEATURES)}
       FROM rk JOIN v USING (universal_id) WHERE rk.r = 1 GROUP BY rk.cluster_id),
nc AS (SELECT w.cluster_id, {', '.join(f'coalesce(mv.{f}, w.{f}) AS {f}' for f in STORED_FEATURES)}
       FROM w LEFT JOIN mv USING (cluster_id))
SELECT cluster_id, feature, value FROM nc UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(STORED_FEATURES)}))"""

SOM_BMU_SQL = _assign("som", _own_metric_sql()) + """
SELECT universal_id, cluster_id AS bmu_id, distance FROM rk WHERE r = 1"""

SOM_TRANSFORM_SQL = _assign("som", _own_metric_sql()) + """
SELECT universal_id, cluster_id FROM rk WHERE r = 1"""

SOM_NODE_HITS_SQL = _assign("som", _own_metric_sql()) + """,
hits AS (SELECT cluster_id, count(*) AS n FROM rk WHERE r = 1 GROUP BY cluster_id)
SELECT w.cluster_id, coalesce(hits.n, 0)::BIGINT AS n FROM w LEFT JOIN hits USING (cluster_id)"""

SCORE_HOUSEHOLDS_SQL = _ranked_own(None) + """
SELECT universal_id, (SELECT run_id FROM rr) AS run_id, cluster_id, distance FROM rk WHERE r = 1"""

FEATURE_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM segment_features),
c AS (SELECT *, count(*) OVER (PARTITION BY universal_id) AS n FROM d)
SELECT universal_id,
       CASE WHEN max(n) >= 2 THEN 'conflict' ELSE 'invalid' END AS reason,
       max(n)::BIGINT AS n_rows
FROM c WHERE n >= 2 OR {_bad()}
GROUP BY universal_id"""

INIT_SAMPLE_SQL = f"""WITH {VALID_SQL},
s AS (SELECT *, CAST(row_number() OVER (ORDER BY md5('42:' || CAST(universal_id AS VARCHAR)), universal_id) AS INTEGER) AS cluster_id
      FROM v QUALIFY cluster_id <= 4)
SELECT cluster_id, universal_id, feature, value
FROM s UNPIVOT (value FOR feature IN ({', '.join(STORED_FEATURES)}))"""
