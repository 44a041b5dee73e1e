-- uses: billing_lines, primary_patient
-- Billing lines of known patients with the primary patient's type and referral.
SELECT bl.tran_id, bl.sr_id, pp.patient_id, pp.ref_party_id, pp.referral_source, pp.patient_type,
    pp.patient_type_description, bl.ref_rowid, bl.patient_rowid
FROM billing_lines bl
JOIN primary_patient pp ON pp.patient_id = bl.patient_id
