-- uses: receipt_rows
-- Patient columns of receipts paid by a known patient.
SELECT receipt_id, paid_by, patient_id, ref_party_id, referral_source, patient_type, patient_type_description
FROM receipt_rows
