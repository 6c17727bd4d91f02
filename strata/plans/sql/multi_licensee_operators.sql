-- Operators with more than one distinct current licensee.
SELECT OperatorCode, count(DISTINCT rtrim(LicenseeCode)) AS LicenseeCount
FROM operator_versions WHERE Is_Current GROUP BY OperatorCode
HAVING count(DISTINCT rtrim(LicenseeCode)) > 1
ORDER BY LicenseeCount DESC, OperatorCode
