-- Current operator rows as archived.
SELECT * FROM operator_versions WHERE Is_Current
