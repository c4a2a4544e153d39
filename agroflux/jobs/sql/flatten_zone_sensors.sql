-- One row per sensor entry of every zone; empty or null lists give none.
SELECT z.id AS "zoneCode", z.nombre AS "zoneId",
       s.id AS "sensorCode", s.nombre AS "sensorId",
       s.latitud AS "sensorLatitude", s.longitud AS "sensorLongitude", s.tipo AS "sensorType"
FROM (SELECT unnest(zonas) AS z FROM zone_registry) AS zones,
     LATERAL (SELECT unnest(z.sensores) AS s) AS sensors
