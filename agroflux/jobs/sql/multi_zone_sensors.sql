-- Sensor names placed in two or more registry rows, with their sorted zone codes.
WITH flat AS (
  SELECT z.id AS zone_code, s.nombre AS sensor_id
  FROM (SELECT unnest(zonas) AS z FROM zone_registry) AS zones,
       LATERAL (SELECT unnest(z.sensores) AS s) AS sensors
)
SELECT sensor_id AS "sensorId", count(*) AS placements,
       list_sort(list(zone_code) FILTER (WHERE zone_code IS NOT NULL)) AS zone_codes
FROM flat
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
HAVING count(*) >= 2
