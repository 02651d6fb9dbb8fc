"""Reference results of the ledger jobs, as DuckDB SQL."""

from __future__ import annotations

from segmentary.sources.ledger import RUN_PARAMS_SQL

RUNS_CTE = f"rp AS ({RUN_PARAMS_SQL.strip()})"

CANDIDATES_CTE = f"""{RUNS_CTE},
cand AS (SELECT * FROM rp WHERE status = 'finished' AND score IS NOT NULL
         AND lower(CAST(score AS VARCHAR)) NOT LIKE '%nan%'
         AND run_id IN (SELECT run_id FROM segment_centroids))"""

SEARCH_LEADERBOARD_SQL = f"""WITH {CANDIDATES_CTE}
SELECT experiment_id, run_id,
       CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY score DESC, run_id) AS INTEGER) AS rank,
       score, model_name, activation_distance
FROM cand"""

LEADERBOARD_BY_METRIC_SQL = f"""WITH {CANDIDATES_CTE},
m AS (SELECT *, CASE WHEN model_name = 'som' THEN activation_distance ELSE 'euclidean' END AS metric FROM cand)
SELECT experiment_id, metric, run_id,
       CAST(row_number() OVER (PARTITION BY experiment_id, metric ORDER BY score DESC, run_id) AS INTEGER) AS rank,
       score
FROM m"""

SOM_RUNS_CTE = f"""{RUNS_CTE},
sr AS (SELECT rp.*, TRY_CAST(json_extract(r.param, '$.k') AS INTEGER) AS k_raw
       FROM rp JOIN (SELECT DISTINCT run_id, param FROM segment_runs) r USING (run_id)
       WHERE rp.model_name = 'som'),
g AS (SELECT run_id, topology, sigma,
             CASE WHEN w IS NULL AND h IS NULL THEN k_raw ELSE w END AS gw,
             CASE WHEN w IS NULL AND h IS NULL THEN k_raw ELSE h END AS gh FROM sr),
gv AS (SELECT * FROM g WHERE gw > 0 AND gh > 0),
nodes AS (SELECT run_id, topology, sigma, gw, CAST(c AS INTEGER) AS cluster_id,
                 CAST(c % gw AS DOUBLE) AS x, CAST(floor(c / gw) AS DOUBLE) AS y0
          FROM gv, range(0, gw * gh) t(c)),
hex AS (SELECT *, CASE WHEN topology = 'hexagonal' AND CAST((gw - 1) - x AS BIGINT) % 2 = 0
                       THEN y0 - 0.5 ELSE y0 END AS y FROM nodes)"""

SOM_GRID_RECT_SQL = f"""WITH {SOM_RUNS_CTE}
SELECT run_id, cluster_id, x, y0 AS y FROM nodes"""

SOM_GRID_HEX_SQL = f"""WITH {SOM_RUNS_CTE}
SELECT run_id, cluster_id, x, y FROM hex"""

SOM_NEIGHBORS_SQL = f"""WITH {SOM_RUNS_CTE}
SELECT a.run_id, a.cluster_id AS bmu_id, b.cluster_id,
       (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS g
FROM hex a JOIN hex b USING (run_id)"""

SOM_INFLUENCE_SQL = f"""WITH {SOM_RUNS_CTE}
SELECT a.run_id, a.cluster_id AS bmu_id, b.cluster_id,
       CASE WHEN a.sigma > 0 THEN exp(-((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) / (2 * a.sigma * a.sigma))
            WHEN a.cluster_id = b.cluster_id THEN 1.0 ELSE 0.0 END AS h
FROM hex a JOIN hex b USING (run_id) WHERE a.sigma IS NOT NULL"""

SOM_SCHEDULE_SQL = f"""WITH {RUNS_CTE},
s AS (SELECT * FROM rp WHERE model_name = 'som' AND max_iter IS NOT NULL AND max_iter > 0
      AND lr IS NOT NULL AND sigma IS NOT NULL
      AND lr_func IN ('constant', 'step', 'decay') AND sigma_func IN ('constant', 'step', 'decay'))
SELECT run_id, CAST(t AS INTEGER) AS t,
       lr * CASE lr_func WHEN 'constant' THEN 1.0 WHEN 'step' THEN 1.0 - t / max_iter ELSE exp(-t / max_iter) END AS lr,
       sigma * CASE sigma_func WHEN 'constant' THEN 1.0 WHEN 'step' THEN 1.0 - t / max_iter ELSE exp(-t / max_iter) END AS sigma
FROM s, range(0, max_iter) r(t)"""
