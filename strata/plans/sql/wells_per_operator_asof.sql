-- Distinct wells per operator as the well dimension stood on 2026-01-15.
SELECT OperatorCode, count(DISTINCT rtrim(WellID)) AS wells FROM well_versions
WHERE Effective_From <= DATE '2026-01-15' AND (Effective_To IS NULL OR DATE '2026-01-15' < Effective_To)
GROUP BY OperatorCode
