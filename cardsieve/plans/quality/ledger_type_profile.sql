SELECT coalesce("type", '(none)') AS "type",
    CASE isfraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'legit' ELSE 'unlabelled' END AS outcome,
    coalesce("type" IN ('TRANSFER', 'CASH_OUT'), false) AS kept_type, count(*) AS row_count,
    count(*) FILTER (isflaggedfraud = 1) AS operator_flagged,
    count(*) FILTER (isfinite(orig_gap) AND abs(orig_gap) > 0.005e0) AS orig_mismatches,
    count(*) FILTER (isfinite(dest_gap) AND abs(dest_gap) > 0.005e0) AS dest_mismatches,
    coalesce(sum({{finite amount}}), 0) AS total_amount
FROM (
    SELECT *, amount - (oldbalanceorg - newbalanceorig) AS orig_gap,
        amount - (newbalancedest - oldbalancedest) AS dest_gap
    FROM wallet_ledger
)
GROUP BY 1, 2, 3
