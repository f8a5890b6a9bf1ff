-- Job run ids shared by two or more runs.
SELECT job_run_id, count(*)::BIGINT AS runs, min(job_trigger_time) AS first_trigger,
       max(job_trigger_time) AS last_trigger, list_sort(list(run_id)) AS run_ids
FROM load_runs GROUP BY job_run_id HAVING count(*) >= 2
