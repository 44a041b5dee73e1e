-- uses: billing_lines
-- Rows of each bill numbered in line order.
SELECT tran_id, sr_id, rowid FROM billing_lines
