-- Offset range, distinct offsets, gaps and stored rows per broker partition.
SELECT topic, "partition",
       min("offset") AS first_offset,
       max("offset") AS last_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) AS stored_rows
FROM feed_records
GROUP BY topic, "partition"
