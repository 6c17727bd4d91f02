-- Every version of the operator with most rows, by licensee.
WITH top AS (SELECT OperatorCode FROM operator_versions GROUP BY OperatorCode ORDER BY count(*) DESC, OperatorCode LIMIT 1)
SELECT OperatorCode, LicenseeCode, Is_Current, Effective_From, Effective_To
FROM operator_versions WHERE OperatorCode = (SELECT OperatorCode FROM top)
ORDER BY LicenseeCode NULLS FIRST, Effective_From, Effective_To
