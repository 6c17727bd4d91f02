-- Well versions valid on 2026-01-15.
SELECT * FROM well_versions
WHERE Effective_From <= DATE '2026-01-15' AND (Effective_To IS NULL OR DATE '2026-01-15' < Effective_To)
