"""DuckDB reference SQL for the queries in :mod:`modelyard.plans.therapies`."""

CATALOGUE_SQL = """
SELECT row_id, drug, target_antigens AS target_protein, approved_or_in_trials AS approval_status,
       phase AS clinical_trial_phase, disease
FROM therapy_targets
WHERE target_antigens IS NOT NULL AND approved_or_in_trials IS NOT NULL AND phase IS NOT NULL AND disease IS NOT NULL
"""

TARGET_COUNTS_SQL = f"""
SELECT disease, count(*) AS n_entries, count(DISTINCT target_protein) AS n_targets
FROM ({CATALOGUE_SQL}) GROUP BY ROLLUP (disease)
"""

TARGET_REWARDS_SQL = f"""
SELECT target_protein, row_number() OVER (ORDER BY min(row_id)) - 1 AS action,
       first(approval_status ORDER BY status_rows DESC, approval_status) AS modal_status,
       first(clinical_trial_phase ORDER BY phase_rows DESC, clinical_trial_phase) AS modal_phase,
       CASE WHEN modal_status = 'Approved' THEN 1.0 WHEN modal_phase = 'Phase III' THEN 0.8
            WHEN modal_phase = 'Phase II' THEN 0.6 ELSE 0.4 END::DOUBLE AS reward
FROM (SELECT *, count(*) OVER (PARTITION BY target_protein, approval_status) AS status_rows,
             count(*) OVER (PARTITION BY target_protein, clinical_trial_phase) AS phase_rows
      FROM ({CATALOGUE_SQL}))
GROUP BY target_protein
"""

CATEGORY_CODES_SQL = """
SELECT row_id,
       if(target_antigens IS NULL, 0, dense_rank() OVER (ORDER BY target_antigens NULLS LAST)) - 1 AS target_code,
       if(approved_or_in_trials IS NULL, 0, dense_rank() OVER (ORDER BY approved_or_in_trials NULLS LAST)) - 1
           AS status_code
FROM therapy_targets
"""

ROTATION_SHAPLEY_VALUES_SQL = f"""
WITH coded AS (
    SELECT row_id, dense_rank() OVER (ORDER BY target_protein) - 1 AS t,
           dense_rank() OVER (ORDER BY approval_status) - 1 AS s
    FROM ({CATALOGUE_SQL})
), worth AS (
    SELECT row_id, ((t + 1) * (s + 2) % 7)::DOUBLE AS prediction, avg((t + 1) * (s + 2) % 7) OVER () AS base_value,
           (SELECT avg((own.t + 1) * (other.s + 2) % 7) FROM coded other) AS target_only,
           (SELECT avg((other.t + 1) * (own.s + 2) % 7) FROM coded other) AS status_only
    FROM coded own
)
SELECT row_id, prediction, base_value,
       (target_only - base_value + prediction - status_only) / 2 AS phi_target,
       (status_only - base_value + prediction - target_only) / 2 AS phi_status
FROM worth
"""
