-- Audit groups (job run, silver table) with two or more records.
SELECT job_run_id, Silver_target_table AS silver_table, count(*)::BIGINT AS records,
       count(DISTINCT (job_trigger_time, task_notebook_path, job_run_id, job_name, job_id, job_start_time,
                       workspace_url, task_run_id, workspace_id, Source_path, Raw_target_table_name,
                       Raw_destination_path, Silver_target_table, Silver_destination_path,
                       Start_timestamp, End_timestamp))::BIGINT AS distinct_records
FROM audit_history GROUP BY job_run_id, Silver_target_table HAVING count(*) >= 2
