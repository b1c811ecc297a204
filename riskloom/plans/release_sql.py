"""DuckDB SQL reference queries for the release jobs."""

_CURRENT_VERSION_STATES = """
SELECT * FROM registry_events
QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY changed_at DESC, change_id DESC) = 1
"""

STAGING_GATE = """
WITH waiting AS (
    SELECT run_id, model_name, finished_at, if(isfinite(val_metrics.f1_fraud), val_metrics.f1_fraud, NULL) AS f1_fraud,
           if(profile = 'credit', 0.45, 0.74)::DOUBLE AS f1_floor, coalesce(f1_fraud >= f1_floor, false) AS staged,
           (SELECT coalesce(max(model_version), 0) FROM registry_events e WHERE e.model_name = r.model_name) AS highest
    FROM model_runs r WHERE run_id NOT IN (SELECT run_id FROM registry_events)
)
SELECT run_id, model_name, f1_fraud, f1_floor, staged,
       if(staged, highest + sum(staged::INT) OVER (PARTITION BY model_name ORDER BY finished_at, run_id), NULL)::INT
           AS new_version
FROM waiting
"""

PROMOTE_STAGING_TO_PRODUCTION = f"""
SELECT model_name, model_version, run_id, stage AS stage_before,
       CASE WHEN winner IS NULL THEN stage WHEN model_version = winner THEN 'Production'
            WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS stage_after
FROM (
    SELECT *, max(model_version) FILTER (stage = 'Staging') OVER (PARTITION BY model_name) AS winner FROM ({_CURRENT_VERSION_STATES})
)
"""

COMPARE_AND_PROMOTE = f"""
WITH versions AS (
    SELECT v.*, if(isfinite(holdout_metrics.f1_fraud), holdout_metrics.f1_fraud, NULL) AS holdout_f1,
           if(isfinite(val_metrics.f1_fraud), val_metrics.f1_fraud, 0) AS val_f1
    FROM ({_CURRENT_VERSION_STATES}) v LEFT JOIN model_runs USING (run_id)
)
SELECT model_name, max(model_version) FILTER (stage = 'Staging') AS challenger_version,
       max(model_version) FILTER (stage = 'Production') AS champion_version,
       arg_max_null(holdout_f1, model_version) FILTER (stage = 'Staging') AS challenger_f1,
       arg_max(val_f1, model_version) FILTER (stage = 'Production') AS champion_f1,
       challenger_f1 - champion_f1 AS delta,
       CASE WHEN challenger_version IS NULL THEN 'no_staging' WHEN challenger_f1 IS NULL THEN 'no_metrics'
            WHEN champion_version IS NULL OR delta >= 0.02 THEN 'promote' ELSE 'keep' END AS action
FROM versions GROUP BY model_name
"""
