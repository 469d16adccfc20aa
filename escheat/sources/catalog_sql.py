"""DuckDB SQL equivalents of the source table scans."""

SCAN_COMMUNES = "SELECT * FROM commune"
SCAN_PARCELS = "SELECT * FROM parcelle"
SCAN_OWNERS = "SELECT * FROM proprietaire"
SCAN_DEATHS = "SELECT * FROM personnes_deces"
SCAN_PARCEL_LINKS = "SELECT * FROM nb_10_parcelle"
SCAN_LOTS = "SELECT * FROM lot_local"
SCAN_PREMISES = "SELECT * FROM bati_0010_local"
