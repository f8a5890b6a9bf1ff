-- Per silver table: distinct audit records with readable, ordered times, and their durations.
WITH a AS (SELECT DISTINCT * FROM audit_history),
t AS (
  SELECT Silver_target_table,
         try_cast(Start_timestamp AS TIMESTAMP) AS s, try_cast(End_timestamp AS TIMESTAMP) AS e
  FROM a
  WHERE regexp_matches(trim(Start_timestamp), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')
    AND regexp_matches(trim(End_timestamp), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'))
SELECT Silver_target_table AS silver_table, count(*)::BIGINT AS records,
       avg((epoch_us(e) - epoch_us(s)) / 1e6) AS avg_seconds,
       max((epoch_us(e) - epoch_us(s)) / 1e6) AS max_seconds,
       sum((epoch_us(e) - epoch_us(s)) / 1e6) AS total_seconds
FROM t WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
GROUP BY Silver_target_table
