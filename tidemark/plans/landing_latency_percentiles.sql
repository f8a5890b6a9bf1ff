-- Per source: nearest-rank percentiles of whole seconds from business time to landing.
WITH l AS (
  SELECT f.source_name,
         floor((epoch_us(f.arrived_at) - epoch_us(try_cast(trim(r.Effective_TimeStamp) AS TIMESTAMP))) / 1e6)::BIGINT AS latency
  FROM landed_rows r JOIN source_files f USING (file_id)
  WHERE regexp_matches(trim(r.Effective_TimeStamp), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')),
c AS (SELECT source_name, latency, count(*) AS n FROM l GROUP BY ALL),
cum AS (SELECT *, sum(n) OVER (PARTITION BY source_name ORDER BY latency) AS cum,
               sum(n) OVER (PARTITION BY source_name) AS total FROM c)
SELECT source_name, max(total)::BIGINT AS lines,
       min(CASE WHEN cum * 100 >= total * 50 THEN latency END) AS p50,
       min(CASE WHEN cum * 100 >= total * 90 THEN latency END) AS p90,
       min(CASE WHEN cum * 100 >= total * 99 THEN latency END) AS p99,
       max(latency) AS max_seconds
FROM cum GROUP BY source_name
