-- Current well rows as archived.
SELECT * FROM well_versions WHERE Is_Current
