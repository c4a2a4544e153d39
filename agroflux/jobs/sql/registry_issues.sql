-- Registry defects: empty zones, sensors listed twice, missing coordinates or
-- type, names that are no provisioned sensor, and provisioned sensors never placed.
WITH zones AS (
  SELECT unnest(zonas) AS z FROM zone_registry
), flat AS (
  SELECT z.id AS zone_code, z.nombre AS zone_id, s.id AS sensor_code, s.nombre AS sensor_id,
         s.latitud AS lat, s.longitud AS lon, s.tipo AS kind
  FROM zones, LATERAL (SELECT unnest(z.sensores) AS s)
), listed AS (
  SELECT sensor_id, count(*) AS n FROM flat WHERE sensor_id IS NOT NULL GROUP BY sensor_id
)
SELECT 'empty_zone' AS issue, z.id AS "zoneCode", z.nombre AS "zoneId",
       CAST(NULL AS BIGINT) AS "sensorCode", CAST(NULL AS VARCHAR) AS "sensorId"
FROM zones WHERE z.sensores IS NULL OR len(z.sensores) = 0
UNION ALL
SELECT 'duplicate_sensor', zone_code, zone_id, sensor_code, flat.sensor_id
FROM flat JOIN listed ON flat.sensor_id = listed.sensor_id WHERE listed.n > 1
UNION ALL
SELECT 'no_coordinates', zone_code, zone_id, sensor_code, sensor_id FROM flat WHERE lat IS NULL OR lon IS NULL
UNION ALL
SELECT 'no_type', zone_code, zone_id, sensor_code, sensor_id FROM flat WHERE kind IS NULL
UNION ALL
SELECT 'unknown_name', zone_code, zone_id, sensor_code, sensor_id FROM flat
WHERE sensor_id IS NULL OR sensor_id NOT IN (SELECT "sensorId" FROM sensor_ids)
UNION ALL
SELECT 'unplaced', NULL, NULL, NULL, "sensorId" FROM sensor_ids
WHERE "sensorId" NOT IN (SELECT sensor_id FROM flat WHERE sensor_id IS NOT NULL)
