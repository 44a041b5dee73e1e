-- Allocations joined to each of their receipt rows that is a payment.
SELECT a.tran_id, a.srv_tran_id, a.srv_sr_id, a.line_id, a.amount, r.payment_type
FROM receipt_allocations a
JOIN receipts r ON r.receipt_id = a.tran_id AND r.payment_type <> 'A'
