"""Reference results of the attribute and encoder jobs, as DuckDB SQL.

Each constant states what one job of :mod:`segmentary.plans.features`
returns, computed the obvious way over the raw tables registered as views.
"""

from __future__ import annotations

from segmentary.sources.snapshot import HOUSEHOLD_SNAPSHOT_SQL

SNAPSHOT_CTE = f"snap AS ({HOUSEHOLD_SNAPSHOT_SQL.strip()})"

# The string attributes of the extract, except the delivery file name.
STRING_ATTRIBUTES = (
    "estimated_household_income", "home_mkt_val", "number_of_children", "child_present",
    "child_under_6_present", "child_6_10_present", "child_11_15_present", "child_16_17_present",
    "education_level", "home_pool", "senior_adult_in_hh", "single_parent", "spanish_speaking",
    "uses_credit_card", "home_office", "household_composition", "occupation", "dwelling_type",
    "home_ownership", "marital_status", "golf_interest", "travel_interest", "cooking_interest",
    "gardening_interest", "pets_interest",
)

CATEGORICAL_LEVELS_SQL = f"""WITH {SNAPSHOT_CTE},
st AS ({' UNION ALL '.join(f"SELECT '{c}' AS attribute, {c} AS level FROM snap" for c in STRING_ATTRIBUTES)}),
lv AS (SELECT attribute, level, count(*)::BIGINT AS n FROM st GROUP BY attribute, level),
lo AS (SELECT DISTINCT attribute, position, level FROM level_orders)
SELECT lv.attribute, lv.level, lv.n, CAST(lo.position AS INTEGER) AS declared_position
FROM lv LEFT JOIN lo ON lo.attribute = lv.attribute AND lo.level = lv.level"""

IMPUTE_MEAN_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT universal_id,
       coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM snap)) AS age,
       coalesce(CAST(length_of_residence AS DOUBLE), (SELECT avg(length_of_residence) FROM snap)) AS length_of_residence
FROM snap"""

RANK_ENCODE_SQL = f"""WITH {SNAPSHOT_CTE},
lv AS (SELECT DISTINCT occupation FROM snap),
rk AS (SELECT occupation, CAST(dense_rank() OVER (ORDER BY occupation ASC NULLS FIRST) AS INTEGER) AS code FROM lv)
SELECT snap.universal_id, rk.code FROM snap JOIN rk ON snap.occupation IS NOT DISTINCT FROM rk.occupation"""

ORDINAL_ENCODE_SQL = f"""WITH {SNAPSHOT_CTE},
st AS ({' UNION ALL '.join(f"SELECT universal_id, '{c}' AS attribute, {c} AS v FROM snap" for c in STRING_ATTRIBUTES)}),
lo AS (SELECT DISTINCT attribute, position, level FROM level_orders)
SELECT st.universal_id, st.attribute, CAST(coalesce(lo.position, 0) AS INTEGER) AS code
FROM st LEFT JOIN lo ON lo.attribute = st.attribute AND lo.level = st.v
WHERE st.attribute IN (SELECT attribute FROM lo)"""

MIN_MAX_SCALE_SQL = f"""WITH {SNAPSHOT_CTE},
r AS (SELECT min(mortgage_interest_rate) AS lo, max(mortgage_interest_rate) AS hi FROM snap)
SELECT universal_id,
       CASE WHEN r.lo IS NULL OR NOT (r.hi - r.lo > 0) THEN 0.0
            ELSE (mortgage_interest_rate - r.lo) / (r.hi - r.lo) END AS scaled
FROM snap, r"""

ZERO_FILL_SCALE_SQL = f"""WITH {SNAPSHOT_CTE},
z AS (SELECT universal_id, CAST(coalesce(outdoor_interest_score, 0) AS DOUBLE) AS v FROM snap),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM z)
SELECT universal_id,
       CASE WHEN NOT (r.hi - r.lo > 0) THEN 0.0 ELSE (v - r.lo) / (r.hi - r.lo) END AS outdoor_interest_score_scale
FROM z, r"""

ONE_HOT_SQL = f"""WITH {SNAPSHOT_CTE},
st AS ({' UNION ALL '.join(f"SELECT universal_id, '{c}' AS attribute, {c} AS v FROM snap" for c in (
    "education_level", "household_composition", "occupation", "dwelling_type", "home_ownership", "marital_status"))}),
lv AS (SELECT DISTINCT attribute, v AS level FROM st)
SELECT st.universal_id, st.attribute, lv.level,
       CAST(CASE WHEN st.v = lv.level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM st JOIN lv ON st.attribute = lv.attribute"""

# Numeric columns ranked by value; the first two are imputed with their mean.
RANKED_NUMERIC = ("age", "length_of_residence", "outdoor_interest_score", "mortgage_interest_rate")
# Text columns ranked by code point: the interest flags.
RANKED_TEXT = ("golf_interest", "travel_interest", "cooking_interest", "gardening_interest", "pets_interest")

ENCODE_SCALE_SQL = f"""WITH {SNAPSHOT_CTE},
imp AS (SELECT *,
          coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM snap)) AS age_i,
          coalesce(CAST(length_of_residence AS DOUBLE), (SELECT avg(length_of_residence) FROM snap)) AS length_of_residence_i
        FROM snap),
num AS ({' UNION ALL '.join(
    f"SELECT universal_id, '{c}' AS c, {c + '_i' if c in ('age', 'length_of_residence') else f'CAST({c} AS DOUBLE)'} AS v FROM imp"
    for c in RANKED_NUMERIC)}),
txt AS ({' UNION ALL '.join(f"SELECT universal_id, '{c}' AS c, {c} AS v FROM imp" for c in RANKED_TEXT)}),
num_codes AS (SELECT c, v, dense_rank() OVER (PARTITION BY c ORDER BY v ASC NULLS FIRST) AS code
              FROM (SELECT DISTINCT c, v FROM num)),
txt_codes AS (SELECT c, v, dense_rank() OVER (PARTITION BY c ORDER BY v ASC NULLS FIRST) AS code
              FROM (SELECT DISTINCT c, v FROM txt)),
ranked AS (SELECT num.universal_id, num.c, num_codes.code FROM num
             JOIN num_codes ON num.c = num_codes.c AND num.v IS NOT DISTINCT FROM num_codes.v
           UNION ALL
           SELECT txt.universal_id, txt.c, txt_codes.code FROM txt
             JOIN txt_codes ON txt.c = txt_codes.c AND txt.v IS NOT DISTINCT FROM txt_codes.v),
st AS ({' UNION ALL '.join(f"SELECT universal_id, '{c}' AS c, {c} AS v FROM snap" for c in STRING_ATTRIBUTES)}),
lo AS (SELECT DISTINCT attribute, position, level FROM level_orders),
ordinal AS (SELECT st.universal_id, st.c, coalesce(lo.position, 0) AS code
            FROM st LEFT JOIN lo ON lo.attribute = st.c AND lo.level = st.v
            WHERE st.c IN (SELECT attribute FROM lo)),
codes AS (SELECT * FROM ranked UNION ALL SELECT * FROM ordinal),
rng AS (SELECT c, min(code) AS lo, max(code) AS hi FROM codes GROUP BY c)
SELECT codes.universal_id, codes.c || '_encode' AS feature,
       CASE WHEN rng.hi > rng.lo THEN (codes.code - rng.lo) / CAST(rng.hi - rng.lo AS DOUBLE) ELSE 0.0 END AS value
FROM codes JOIN rng USING (c)"""

HOUSEHOLD_FEATURES_SQL = f"""
SELECT universal_id, feature, CAST(NULL AS VARCHAR) AS level, value FROM ({ENCODE_SCALE_SQL}) e
UNION ALL
SELECT universal_id, attribute || '_onehot' AS feature, level, CAST(value AS DOUBLE) AS value FROM ({ONE_HOT_SQL}) o"""

ATTRIBUTE_DRIFT_SQL = f"""WITH {SNAPSHOT_CTE},
st AS ({' UNION ALL '.join(f"SELECT '{c}' AS attribute, {c} AS level, updated_at >= TIMESTAMP '2026-07-01' AS new FROM snap" for c in STRING_ATTRIBUTES)}),
lv AS (SELECT attribute, level, count(*) FILTER (NOT new) AS o, count(*) FILTER (new) AS n FROM st GROUP BY attribute, level),
al AS (SELECT *, sum(o) OVER (PARTITION BY attribute) AS all_o, sum(n) OVER (PARTITION BY attribute) AS all_n FROM lv)
SELECT attribute, any_value(all_o)::BIGINT AS n_old, any_value(all_n)::BIGINT AS n_new,
       CASE WHEN any_value(all_o) > 0 AND any_value(all_n) > 0 THEN sum(abs(o / all_o - n / all_n)) / 2 END AS drift,
       coalesce(sum(n) FILTER (o = 0), 0)::BIGINT AS n_unseen
FROM al GROUP BY attribute"""
