-- uses: insurer_lines
-- Insurer payer lines answered and refused, by each line's latest answer.
SELECT carrier_id, insurance_carrier, count(*) AS payer_line_count, count(a.tran_id) AS answered_lines,
    count(*) FILTER (billed_amt > 0 AND adjusted_amt >= billed_amt) AS denied_lines,
    count(*) FILTER (billed_amt > 0 AND adjusted_amt >= billed_amt) / nullif(count(a.tran_id), 0) AS denial_rate
FROM insurer_lines i
LEFT JOIN (
    SELECT * FROM claim_responses
    QUALIFY row_number() OVER (PARTITION BY tran_id, sr_id, line_id ORDER BY response_date DESC NULLS LAST, response_id DESC) = 1
) a USING (tran_id, sr_id, line_id)
GROUP BY ALL
