-- Source rows whose reference points at no parent row.
SELECT child, parent, CAST(orphan_rows AS BIGINT) AS orphan_rows, CAST(orphan_values AS BIGINT) AS orphan_values
FROM (
    SELECT 'bill_headers.patient_id' AS child, 'patients.id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.patient_id)) AS orphan_values
    FROM bill_headers c
    WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id)
    UNION ALL
    SELECT 'receipts.patient_id' AS child, 'patients.id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.patient_id)) AS orphan_values
    FROM receipts c
    WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id)
    UNION ALL
    SELECT 'patient_type_assignments.patient_id' AS child, 'patients.id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.patient_id)) AS orphan_values
    FROM patient_type_assignments c
    WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id)
    UNION ALL
    SELECT 'bill_lines.tran_id' AS child, 'bill_headers.tran_id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.tran_id)) AS orphan_values
    FROM bill_lines c
    WHERE c.tran_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bill_headers p WHERE p.tran_id = c.tran_id)
    UNION ALL
    SELECT 'payer_lines.tran_id+sr_id' AS child, 'bill_lines.tran_id+sr_id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.tran_id, c.sr_id)) AS orphan_values
    FROM payer_lines c
    WHERE c.tran_id IS NOT NULL AND c.sr_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bill_lines p WHERE p.tran_id = c.tran_id AND p.sr_id = c.sr_id)
    UNION ALL
    SELECT 'aging_entries.tran_id+sr_id+line_id' AS child, 'payer_lines.tran_id+sr_id+line_id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.tran_id, c.sr_id, c.line_id)) AS orphan_values
    FROM aging_entries c
    WHERE c.tran_id IS NOT NULL AND c.sr_id IS NOT NULL AND c.line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payer_lines p WHERE p.tran_id = c.tran_id AND p.sr_id = c.sr_id AND p.line_id = c.line_id)
    UNION ALL
    SELECT 'receipt_allocations.srv_tran_id+srv_sr_id+line_id' AS child, 'payer_lines.tran_id+sr_id+line_id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.srv_tran_id, c.srv_sr_id, c.line_id)) AS orphan_values
    FROM receipt_allocations c
    WHERE c.srv_tran_id IS NOT NULL AND c.srv_sr_id IS NOT NULL AND c.line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payer_lines p WHERE p.tran_id = c.srv_tran_id AND p.sr_id = c.srv_sr_id AND p.line_id = c.line_id)
    UNION ALL
    SELECT 'receipt_allocations.tran_id' AS child, 'receipts.receipt_id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.tran_id)) AS orphan_values
    FROM receipt_allocations c
    WHERE c.tran_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM receipts p WHERE p.receipt_id = c.tran_id)
    UNION ALL
    SELECT 'bill_lines.billing_id' AS child, 'procedure_codes.billing_id' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.billing_id)) AS orphan_values
    FROM bill_lines c
    WHERE c.billing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM procedure_codes p WHERE p.billing_id = c.billing_id)
    UNION ALL
    SELECT 'bill_headers.doctor_id' AS child, 'employee' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.doctor_id)) AS orphan_values
    FROM bill_headers c
    WHERE c.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'employee') p WHERE p.srno = c.doctor_id)
    UNION ALL
    SELECT 'bill_headers.perf_provider_id' AS child, 'employee' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.perf_provider_id)) AS orphan_values
    FROM bill_headers c
    WHERE c.perf_provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'employee') p WHERE p.srno = c.perf_provider_id)
    UNION ALL
    SELECT 'bill_headers.createdby_id' AS child, 'employee' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.createdby_id)) AS orphan_values
    FROM bill_headers c
    WHERE c.createdby_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'employee') p WHERE p.srno = c.createdby_id)
    UNION ALL
    SELECT 'bill_lines.createdby_id' AS child, 'employee' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.createdby_id)) AS orphan_values
    FROM bill_lines c
    WHERE c.createdby_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'employee') p WHERE p.srno = c.createdby_id)
    UNION ALL
    SELECT 'receipts.doctor_id' AS child, 'employee' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.doctor_id)) AS orphan_values
    FROM receipts c
    WHERE c.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'employee') p WHERE p.srno = c.doctor_id)
    UNION ALL
    SELECT 'bill_headers.office_id' AS child, 'office' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.office_id)) AS orphan_values
    FROM bill_headers c
    WHERE c.office_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'office') p WHERE p.srno = c.office_id)
    UNION ALL
    SELECT 'receipts.office_id' AS child, 'office' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.office_id)) AS orphan_values
    FROM receipts c
    WHERE c.office_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'office') p WHERE p.srno = c.office_id)
    UNION ALL
    SELECT 'payer_lines.insurance_id' AS child, 'plan' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.insurance_id)) AS orphan_values
    FROM payer_lines c
    WHERE c.insurance_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'plan') p WHERE p.srno = c.insurance_id)
    UNION ALL
    SELECT 'receipts.insurance_id' AS child, 'plan' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.insurance_id)) AS orphan_values
    FROM receipts c
    WHERE c.insurance_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'plan') p WHERE p.srno = c.insurance_id)
    UNION ALL
    SELECT 'receipts.insurance_carrier_id' AS child, 'carrier' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.insurance_carrier_id)) AS orphan_values
    FROM receipts c
    WHERE c.insurance_carrier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'carrier') p WHERE p.srno = c.insurance_carrier_id)
    UNION ALL
    SELECT 'patients.referral_party_id' AS child, 'referral' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.referral_party_id)) AS orphan_values
    FROM patients c
    WHERE c.referral_party_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT srno FROM master_codes WHERE code_set = 'referral') p WHERE p.srno = c.referral_party_id)
    UNION ALL
    SELECT 'patient_type_assignments.patient_type' AS child, 'patient_type' AS parent, count(*) AS orphan_rows, count(DISTINCT (c.patient_type)) AS orphan_values
    FROM patient_type_assignments c
    WHERE c.patient_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT code FROM master_codes WHERE code_set = 'patient_type') p WHERE p.code = c.patient_type)
) r
