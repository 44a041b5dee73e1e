-- Receipt ids held by more than one staged receipt.
SELECT receipt_id, count(*) AS n_rows FROM receipts WHERE receipt_id IS NOT NULL GROUP BY receipt_id HAVING count(*) > 1
