-- The legacy layer's seven coding attributes, geometry dropped.
SELECT PROVNO, KABKOTNO, KODE2010, PROVINSI, KABKOT, KabCode_Nu, KODE2010B FROM legacy_district_layer
