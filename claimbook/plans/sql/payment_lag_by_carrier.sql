-- uses: insurer_lines, join_cash_allocations
-- Days from service to the first payment of each insurer payer line.
SELECT carrier_id, insurance_carrier, count(*) AS paid_lines, avg(lag) AS avg_days, median(lag) AS median_days
FROM (
    SELECT DISTINCT i.*, served, first_payment - served AS lag
    FROM insurer_lines i
    JOIN (
        SELECT p.srv_tran_id, p.srv_sr_id, p.line_id, min(posted_date) AS first_payment
        FROM allocation_postings p JOIN join_cash_allocations a USING (tran_id, srv_tran_id, srv_sr_id, line_id)
        GROUP BY ALL
    ) f ON f.srv_tran_id = i.tran_id AND f.srv_sr_id = i.sr_id AND f.line_id = i.line_id
    JOIN (
        SELECT l.tran_id, l.sr_id, CASE WHEN form_flag = 'U' THEN service_date ELSE service_from END AS served
        FROM bill_lines l LEFT JOIN bill_headers h USING (tran_id)
    ) s ON s.tran_id = i.tran_id AND s.sr_id = i.sr_id
    WHERE first_payment - served IS NOT NULL
) lags
GROUP BY ALL
