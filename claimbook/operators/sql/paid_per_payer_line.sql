-- Money paid to each payer line by payments (payment_type <> 'A').
SELECT a.srv_tran_id, a.srv_sr_id, a.line_id, CAST(sum(a.amount) AS DECIMAL(28, 2)) AS amount
FROM receipt_allocations a
JOIN receipts r ON r.receipt_id = a.tran_id AND r.payment_type <> 'A'
GROUP BY a.srv_tran_id, a.srv_sr_id, a.line_id
