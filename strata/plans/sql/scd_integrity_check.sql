-- Integrity counts of both Type 2 dimensions (pairs enumerated by brute force).
SELECT 'operator' AS dimension,
       (SELECT count(*) FROM (SELECT OperatorCode, LicenseeCode FROM operator_versions WHERE Is_Current GROUP BY ALL HAVING count(*) > 1)) AS multi_current_keys,
       (SELECT count(*) FROM (SELECT row_number() OVER () AS id, * FROM operator_versions) a
            JOIN (SELECT row_number() OVER () AS id, * FROM operator_versions) b ON a.OperatorCode IS NOT DISTINCT FROM b.OperatorCode AND a.LicenseeCode IS NOT DISTINCT FROM b.LicenseeCode AND a.id < b.id
        WHERE a.Effective_From < coalesce(b.Effective_To, DATE '9999-12-31')
          AND b.Effective_From < coalesce(a.Effective_To, DATE '9999-12-31')
          AND a.Effective_From < coalesce(a.Effective_To, DATE '9999-12-31')
          AND b.Effective_From < coalesce(b.Effective_To, DATE '9999-12-31')) AS overlapping_pairs,
       (SELECT count(*) FROM operator_versions WHERE Effective_From >= Effective_To) AS bad_ranges,
       (SELECT count(*) FROM operator_versions WHERE Is_Current AND Effective_To <> DATE '9999-12-31') AS current_closed,
       (SELECT count(*) FROM operator_versions WHERE NOT Is_Current AND (Effective_To IS NULL OR Effective_To = DATE '9999-12-31')) AS expired_open
UNION ALL
SELECT 'well' AS dimension,
       (SELECT count(*) FROM (SELECT WellID FROM well_versions WHERE Is_Current GROUP BY ALL HAVING count(*) > 1)) AS multi_current_keys,
       (SELECT count(*) FROM (SELECT row_number() OVER () AS id, * FROM well_versions) a
            JOIN (SELECT row_number() OVER () AS id, * FROM well_versions) b ON a.WellID IS NOT DISTINCT FROM b.WellID AND a.id < b.id
        WHERE a.Effective_From < coalesce(b.Effective_To, DATE '9999-12-31')
          AND b.Effective_From < coalesce(a.Effective_To, DATE '9999-12-31')
          AND a.Effective_From < coalesce(a.Effective_To, DATE '9999-12-31')
          AND b.Effective_From < coalesce(b.Effective_To, DATE '9999-12-31')) AS overlapping_pairs,
       (SELECT count(*) FROM well_versions WHERE Effective_From >= Effective_To) AS bad_ranges,
       (SELECT count(*) FROM well_versions WHERE Is_Current AND Effective_To <> DATE '9999-12-31') AS current_closed,
       (SELECT count(*) FROM well_versions WHERE NOT Is_Current AND (Effective_To IS NULL OR Effective_To = DATE '9999-12-31')) AS expired_open
