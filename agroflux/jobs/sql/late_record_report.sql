-- Records trailing the greatest record time of all smaller offsets in their
-- broker partition by more than five minutes; replayed copies count once.
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_records
), ahead AS (
  SELECT topic, "partition", "offset",
         epoch_us(max("timestamp") OVER (
           PARTITION BY topic, "partition" ORDER BY "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp") AS behind_us
  FROM records
)
SELECT topic, "partition",
       count(*) AS records,
       count(*) FILTER (WHERE behind_us > 300000000) AS late_records,
       coalesce(max(behind_us) FILTER (WHERE behind_us > 300000000), 0) / 1e6 AS max_lateness_seconds
FROM ahead
GROUP BY topic, "partition"
