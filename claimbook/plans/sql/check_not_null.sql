-- Staged receipts without a receipt id.
SELECT * FROM receipts WHERE receipt_id IS NULL
