-- uses: billing_lines
-- Billing lines of each visit numbered over all history.
SELECT ref_id, tran_id, sr_id, ref_rowid FROM billing_lines
