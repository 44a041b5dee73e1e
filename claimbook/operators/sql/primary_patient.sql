-- One row per patient with the type assigned at the lowest srno and the referral source.
SELECT patient_id, patient_no, patient, patient_type, patient_type_description, ref_party_id, referral_source
FROM (
    SELECT
        pt.id AS patient_id, pt.patient_no, pt.lastname || ', ' || pt.firstname AS patient,
        tm.code AS patient_type, tm.name AS patient_type_description,
        r.srno AS ref_party_id, r.name AS referral_source,
        row_number() OVER (PARTITION BY pt.id ORDER BY a.srno NULLS FIRST, a.patient_type NULLS FIRST) AS rn
    FROM patients pt
    LEFT JOIN (SELECT srno, name FROM master_codes WHERE code_set = 'referral') r ON r.srno = pt.referral_party_id
    LEFT JOIN patient_type_assignments a ON a.patient_id = pt.id
    LEFT JOIN (SELECT code, name FROM master_codes WHERE code_set = 'patient_type') tm ON tm.code = a.patient_type
) ranked
WHERE rn = 1
