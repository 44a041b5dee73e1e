-- uses: receipt_allocation_totals, primary_patient
-- Every receipt with members, payer labels, patient columns and row values.
WITH keyed AS (
    SELECT r.*,
        CASE WHEN r.paid_by = 'I' AND r.ins_type = 'P' THEN r.insurance_id ELSE 0 END AS plan_key
    FROM receipts r
),
planned AS (
    SELECT k.*, pn.name AS plan_name,
        CASE WHEN k.paid_by = 'I' THEN
            CASE WHEN k.ins_type = 'A' THEN 0 WHEN k.ins_type = 'C' THEN k.insurance_carrier_id
                 WHEN k.ins_type = 'P' THEN pn.parent_srno ELSE 0 END
        ELSE 0 END AS carrier_key
    FROM keyed k
    LEFT JOIN (SELECT srno, name, parent_srno FROM master_codes WHERE code_set = 'plan') pn ON pn.srno = k.plan_key
)
SELECT
    p.receipt_id, p.paid_by, p.ins_type, p.payment_type, p.amount, p.refund_amount, p.unapply_amount,
    p.receipt_date,
    coalesce(o.srno, 0) AS office_id, coalesce(o.code, 'All') AS office_code, coalesce(o.name, 'All') AS office,
    coalesce(d.srno, 0) AS doctor_id,
    CASE WHEN d.srno IS NULL THEN 'All' ELSE d.name || ', ' || d.first_name END AS provider,
    p.doctor_id AS perf_doctor_id,
    CASE WHEN d.srno IS NULL THEN 'All' ELSE d.name || ', ' || d.first_name END AS performing_provider,
    CAST(p.carrier_key AS BIGINT) AS carrier_id,
    CASE WHEN p.paid_by = 'P' THEN 'Patient Paid' ELSE coalesce(c.name, 'All Insurance Carrier') END
        AS insurance_carrier,
    CAST(p.plan_key AS BIGINT) AS plan_id,
    CASE WHEN p.paid_by = 'P' THEN 'Patient Paid' ELSE coalesce(p.plan_name, 'All Insurance Plan') END
        AS insurance_plan,
    c.name AS carrier_name, p.plan_name,
    pp.patient_id, pp.ref_party_id, pp.referral_source, pp.patient_type, pp.patient_type_description,
    CASE WHEN p.payment_type = 'A' THEN 0 ELSE t.over_paid END AS v_over_paid,
    CASE WHEN p.payment_type = 'A' THEN 0 WHEN p.paid_by = 'I' THEN p.unapply_amount ELSE 0 END AS v_rmp,
    CASE WHEN p.payment_type = 'A'
         THEN coalesce(p.unapply_amount, 0) - coalesce(p.refund_amount, 0) + t.amount ELSE 0 END
        AS v_adjustment_negative
FROM planned p
LEFT JOIN receipt_allocation_totals t ON t.tran_id = p.receipt_id
LEFT JOIN (SELECT srno, code, name FROM master_codes WHERE code_set = 'office') o ON o.srno = p.office_id
LEFT JOIN (SELECT srno, name, first_name FROM master_codes WHERE code_set = 'employee') d ON d.srno = p.doctor_id
LEFT JOIN (SELECT srno, name FROM master_codes WHERE code_set = 'carrier') c ON c.srno = p.carrier_key
LEFT JOIN primary_patient pp ON pp.patient_id = p.patient_id AND p.paid_by = 'P'
