-- Allocations whose payer line or receipt does not exist.
SELECT a.tran_id, a.srv_tran_id, a.srv_sr_id, a.line_id, a.amount,
    CASE WHEN p.tran_id IS NULL AND r.receipt_id IS NULL THEN 'neither'
         WHEN p.tran_id IS NULL THEN 'no payer line' ELSE 'no receipt' END AS reason
FROM receipt_allocations a
LEFT JOIN (SELECT DISTINCT tran_id, sr_id, line_id FROM payer_lines) p
    ON p.tran_id = a.srv_tran_id AND p.sr_id = a.srv_sr_id AND p.line_id = a.line_id
LEFT JOIN (SELECT DISTINCT receipt_id FROM receipts) r ON r.receipt_id = a.tran_id
WHERE p.tran_id IS NULL OR r.receipt_id IS NULL
