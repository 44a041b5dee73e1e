-- uses: fee_lookup
-- First insurers' answers that allow less than the fee schedule, or than the amount billed if that is lower.
SELECT DISTINCT p.tran_id, p.sr_id, p.line_id, p.insurance_id,
    CAST(least(fee, billed_amt) AS DECIMAL(28, 2)) AS contract_allowed,
    CAST(billed_amt - a.adjusted_amt AS DECIMAL(28, 2)) AS insurer_allowed,
    CAST(least(fee, billed_amt) - billed_amt + a.adjusted_amt AS DECIMAL(28, 2)) AS shortfall
FROM payer_lines p
JOIN bill_lines l ON l.tran_id = p.tran_id AND l.sr_id = p.sr_id AND l.ins_min_line_id = p.line_id
JOIN (SELECT tran_id, sr_id, min(allowed_amt) AS fee FROM fee_lookup GROUP BY ALL) f ON f.tran_id = p.tran_id AND f.sr_id = p.sr_id
JOIN (
    SELECT * FROM claim_responses
    QUALIFY row_number() OVER (PARTITION BY tran_id, sr_id, line_id ORDER BY response_date DESC NULLS LAST, response_id DESC) = 1
) a ON a.tran_id = p.tran_id AND a.sr_id = p.sr_id AND a.line_id = p.line_id
WHERE p.line_id <> -1 AND NOT (billed_amt > 0 AND a.adjusted_amt >= billed_amt)
    AND least(fee, billed_amt) > billed_amt - a.adjusted_amt AND fee IS NOT NULL
