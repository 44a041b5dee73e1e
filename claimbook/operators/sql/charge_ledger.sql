-- uses: charge_rows
-- Charge side of the ledger: 25 keys, summed measures, AR buckets on today's date.
WITH labelled AS (
    SELECT
        r.patient_id, CAST(r.bill_no AS VARCHAR) AS bill_no, r.service_date AS actual_date, 'C' AS row_type,
        r.office_id, o.code AS office_code, o.name AS office,
        r.doctor_id, d1.name || ', ' || d1.first_name AS provider,
        r.perf_provider_id AS perf_doctor_id, d2.name || ', ' || d2.first_name AS performing_provider,
        CASE WHEN NOT r.has_payer_line THEN 0 ELSE coalesce(c.srno, 0) END AS carrier_id,
        CASE WHEN NOT r.has_payer_line THEN '(Zero Charge)' ELSE coalesce(c.name, 'Patient Responsible') END
            AS insurance_carrier,
        CASE WHEN NOT r.has_payer_line THEN 0 ELSE coalesce(pn.srno, 0) END AS plan_id,
        CASE WHEN NOT r.has_payer_line THEN '(Zero Charge)' ELSE coalesce(pn.name, 'Patient Responsible') END
            AS insurance_plan,
        r.ref_party_id, r.referral_source, r.patient_type, r.patient_type_description,
        r.bill_created_by, r.cpt_created_by, r.billheader_created_date, r.billdetail_created_date,
        r.billing_id, r.cpt_descr,
        r.v_patient_count, r.v_patient_visit_count, r.v_cpt_count, r.v_charges, r.v_adjustment_plus,
        r.v_allowed_amount, r.v_pat_write_off, r.v_ins_write_off, r.v_open_credit, r.v_pat_balance_due,
        r.v_ins_balance_due, r.v_pat_net_revenue, r.v_ins_net_revenue
    FROM charge_rows r
    LEFT JOIN (SELECT srno, code, name FROM master_codes WHERE code_set = 'office') o ON o.srno = r.office_id
    LEFT JOIN (SELECT srno, name, parent_srno FROM master_codes WHERE code_set = 'plan') pn ON pn.srno = r.insurance_id
    LEFT JOIN (SELECT srno, name FROM master_codes WHERE code_set = 'carrier') c ON c.srno = pn.parent_srno
    LEFT JOIN (SELECT srno, name, first_name FROM master_codes WHERE code_set = 'employee') d1 ON d1.srno = r.doctor_id
    LEFT JOIN (SELECT srno, name, first_name FROM master_codes WHERE code_set = 'employee') d2
        ON d2.srno = r.perf_provider_id
),
grouped AS (
    SELECT
        patient_id, bill_no, actual_date, row_type, office_id, office_code, office, doctor_id, provider,
        perf_doctor_id, performing_provider, carrier_id, insurance_carrier, plan_id, insurance_plan,
        ref_party_id, referral_source, patient_type, patient_type_description, bill_created_by, cpt_created_by,
        billheader_created_date, billdetail_created_date, billing_id, cpt_descr,
        CAST(sum(v_patient_count) AS BIGINT) AS patient_count,
        CAST(sum(v_patient_visit_count) AS BIGINT) AS patient_visit_count,
        CAST(sum(v_cpt_count) AS DECIMAL(28, 2)) AS cpt_count,
        CAST(sum(v_charges) AS DECIMAL(28, 2)) AS charges,
        CAST(sum(v_adjustment_plus) AS DECIMAL(28, 2)) AS adjustment_plus,
        CAST(sum(v_allowed_amount) AS DECIMAL(28, 2)) AS allowed_amount,
        CAST(0 AS DECIMAL(28, 2)) AS gross_revenue,
        CAST(sum(v_pat_write_off) AS DECIMAL(28, 2)) AS pat_write_off,
        CAST(sum(v_ins_write_off) AS DECIMAL(28, 2)) AS ins_write_off,
        CAST(sum(v_pat_write_off) + sum(v_ins_write_off) AS DECIMAL(28, 2)) AS total_write_off,
        CAST(0 AS DECIMAL(28, 2)) AS refund,
        CAST(sum(v_open_credit) AS DECIMAL(28, 2)) AS open_credit,
        CAST(0 AS DECIMAL(28, 2)) AS over_paid,
        CAST(0 AS DECIMAL(28, 2)) AS rmp,
        CAST(0 AS DECIMAL(28, 2)) AS adjustment_negative,
        CAST(sum(v_pat_balance_due) AS DECIMAL(28, 2)) AS pat_balance_due,
        CAST(sum(v_ins_balance_due) AS DECIMAL(28, 2)) AS ins_balance_due,
        CAST(sum(v_pat_balance_due) + sum(v_ins_balance_due) AS DECIMAL(28, 2)) AS total_balance_due,
        CAST(sum(v_pat_net_revenue) AS DECIMAL(28, 2)) AS pat_net_revenue,
        CAST(sum(v_ins_net_revenue) AS DECIMAL(28, 2)) AS ins_net_revenue,
        CAST(sum(v_pat_net_revenue) + sum(v_ins_net_revenue) AS DECIMAL(28, 2)) AS total_net_revenue
    FROM labelled
    GROUP BY ALL
)
SELECT
    patient_id, bill_no, actual_date, row_type, office_id, office_code, office, doctor_id, provider,
    perf_doctor_id, performing_provider, CAST(carrier_id AS BIGINT) AS carrier_id, insurance_carrier,
    CAST(plan_id AS BIGINT) AS plan_id, insurance_plan, ref_party_id, referral_source, patient_type,
    patient_type_description, bill_created_by, cpt_created_by, billheader_created_date, billdetail_created_date,
    billing_id, cpt_descr, patient_count, patient_visit_count, cpt_count, charges, adjustment_plus,
    allowed_amount, gross_revenue, pat_write_off, ins_write_off, total_write_off, refund, open_credit,
    over_paid, rmp, adjustment_negative, pat_balance_due, ins_balance_due, total_balance_due,
    CAST(CASE WHEN date_diff('day', actual_date, current_date) <= 30 THEN total_balance_due ELSE 0 END AS DECIMAL(28, 2)) AS ar_30,
    CAST(CASE WHEN date_diff('day', actual_date, current_date) > 30
              AND date_diff('day', actual_date, current_date) <= 60 THEN total_balance_due ELSE 0 END AS DECIMAL(28, 2)) AS ar_30_60,
    CAST(CASE WHEN date_diff('day', actual_date, current_date) > 60
              AND date_diff('day', actual_date, current_date) <= 90 THEN total_balance_due ELSE 0 END AS DECIMAL(28, 2)) AS ar_60_90,
    CAST(CASE WHEN date_diff('day', actual_date, current_date) > 90 THEN total_balance_due ELSE 0 END AS DECIMAL(28, 2)) AS ar_90,
    pat_net_revenue, ins_net_revenue, total_net_revenue
FROM grouped
