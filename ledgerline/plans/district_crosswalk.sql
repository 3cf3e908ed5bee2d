-- The district layer without its geometry.
SELECT OBJECTID, KABKOT, KABKOT_ID, PROVINSI FROM district_layer
