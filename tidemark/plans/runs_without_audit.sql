-- Runs with no audit record for an expected (switched-on) flow.
WITH recs AS (SELECT DISTINCT * FROM flow_registry),
exp AS (SELECT DISTINCT lower(silver_target_table) AS silver_table FROM recs
        WHERE coalesce(lower(trim(run_flag)) NOT IN ('false', 'n', 'no', '0'), true))
SELECT r.run_id, r.job_run_id, r.job_trigger_time, e.silver_table
FROM load_runs r, exp e
WHERE NOT EXISTS (SELECT 1 FROM audit_history a
                  WHERE a.job_run_id = r.job_run_id AND lower(a.Silver_target_table) = e.silver_table)
