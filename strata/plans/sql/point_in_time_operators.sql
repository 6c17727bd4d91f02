-- Operator versions valid on 2026-10-20.
SELECT * FROM operator_versions
WHERE Effective_From <= DATE '2026-10-20' AND (Effective_To IS NULL OR DATE '2026-10-20' < Effective_To)
