-- uses: billing_lines
-- Billing lines of each patient numbered over all history.
SELECT patient_id, tran_id, sr_id, patient_rowid FROM billing_lines
