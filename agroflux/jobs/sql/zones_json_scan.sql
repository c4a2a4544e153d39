-- The registry document read back whole: the stored zones value itself.
SELECT zonas FROM zone_registry
