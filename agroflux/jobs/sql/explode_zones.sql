-- One row per zone of the registry document, sensor list as stored.
SELECT z.id AS "zoneCode", z.nombre AS "zoneId", z.sensores AS sensores
FROM (SELECT unnest(zonas) AS z FROM zone_registry)
