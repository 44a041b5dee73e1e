-- Every receipt row and column as exported.
SELECT * FROM receipts
