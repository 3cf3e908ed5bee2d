-- The province layer without its geometry.
SELECT OBJECTID, PROVINSI, Region FROM province_layer
