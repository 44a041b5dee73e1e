-- Each patient with every assigned type and its referral source.
SELECT pt.id AS patient_id, pt.patient_no, a.srno AS assignment_srno, a.patient_type AS assigned_type,
    tm.code AS patient_type, tm.name AS patient_type_description, r.srno AS ref_party_id, r.name AS referral_source
FROM patients pt
LEFT JOIN (SELECT srno, name FROM master_codes WHERE code_set = 'referral') r ON r.srno = pt.referral_party_id
LEFT JOIN patient_type_assignments a ON a.patient_id = pt.id
LEFT JOIN (SELECT code, name FROM master_codes WHERE code_set = 'patient_type') tm ON tm.code = a.patient_type
