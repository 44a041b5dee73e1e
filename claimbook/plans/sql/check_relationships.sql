-- uses: receipt_ledger
-- Patients on the receipt ledger that are not known patients.
SELECT patient_id, count(*) AS n_rows
FROM receipt_ledger
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL)
GROUP BY patient_id
