-- uses: join_cash_allocations
-- The day on which each payer line's first payment was posted.
SELECT p.srv_tran_id AS tran_id, p.srv_sr_id AS sr_id, p.line_id, min(posted_date) AS first_payment
FROM allocation_postings p
WHERE (tran_id, srv_tran_id, srv_sr_id, line_id) IN (SELECT (tran_id, srv_tran_id, srv_sr_id, line_id) FROM join_cash_allocations)
GROUP BY ALL
HAVING min(posted_date) IS NOT NULL
