-- Mode transitions between consecutive well versions.
SELECT a.ModeDesc AS from_mode, b.ModeDesc AS to_mode, count(*) AS transitions
FROM well_versions a JOIN well_versions b
  ON a.WellID = b.WellID AND a.Effective_To = b.Effective_From
WHERE a.Effective_To <> DATE '9999-12-31'
GROUP BY ALL
