-- Latest readable end time per silver table and its lag behind the newest end.
WITH t AS (
  SELECT Silver_target_table, job_run_id, try_cast(End_timestamp AS TIMESTAMP) AS e FROM audit_history
  WHERE regexp_matches(trim(End_timestamp), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')),
l AS (
  SELECT Silver_target_table, e, job_run_id FROM t WHERE e IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Silver_target_table ORDER BY e DESC, job_run_id DESC) = 1)
SELECT Silver_target_table AS silver_table, e AS last_end, job_run_id AS last_job_run_id,
       (epoch_us((SELECT max(e) FROM t)) - epoch_us(e)) / 3600e6 AS lag_hours
FROM l
