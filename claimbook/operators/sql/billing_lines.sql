-- Bill lines with header, case code, procedure description, fee, creator names and numbers.
WITH emp AS (
    SELECT srno, name, first_name FROM master_codes WHERE code_set = 'employee'
),
joined AS (
    SELECT
        h.tran_id, l.sr_id, h.bill_no,
        CASE WHEN l.form_flag = 'U' THEN l.service_date ELSE h.service_from END AS service_date,
        h.total_amt AS total_amount, h.patient_id, h.ref_id, h.doctor_id, h.perf_provider_id, h.office_id,
        CASE WHEN l.form_flag = 'U' THEN c.billing_id ELSE l.billing_id END AS billing_id,
        p.descr AS cpt_descr, l.billing_amt, l.billing_qty, h.adjustment_bill,
        l.amount AS total_billing_amount, f.approved_amt AS allowed_amt,
        l.total_ins_paid, l.total_patient_paid, l.total_ins_writeoff, l.total_patient_writeoff,
        l.is_pending, l.min_line_id, l.ins_min_line_id, l.ins_balance, l.pat_balance,
        l.resp_party_id, l.resp_party_type, l.pat_open_credit,
        e1.name || e1.first_name AS bill_created_by,
        e2.name || e2.first_name AS cpt_created_by,
        CAST(h.created_date AS DATE) AS billheader_created_date,
        CAST(l.created_date AS DATE) AS billdetail_created_date,
        f.from_date AS tie_from, c.billing_id AS tie_case
    FROM bill_headers h
    JOIN bill_lines l ON l.tran_id = h.tran_id
    LEFT JOIN case_codes c ON c.tran_id = l.tran_id AND c.sr_id = l.sr_id
    JOIN procedure_codes p ON p.billing_id = coalesce(l.billing_id, c.billing_id)
    LEFT JOIN fee_prices f
        ON f.schedule_id = l.fee_schedule_id
        AND f.cpt_code = coalesce(l.billing_id, c.billing_id)
        AND coalesce(l.service_date, h.service_from) > f.from_date
        AND coalesce(l.service_date, h.service_from) < f.to_date
    LEFT JOIN emp e1 ON e1.srno = h.createdby_id
    LEFT JOIN emp e2 ON e2.srno = l.createdby_id
)
SELECT
    tran_id, sr_id, bill_no, service_date, total_amount, patient_id, ref_id, doctor_id, perf_provider_id,
    office_id, billing_id, cpt_descr, billing_amt, billing_qty, adjustment_bill, total_billing_amount,
    allowed_amt, total_ins_paid, total_patient_paid, total_ins_writeoff, total_patient_writeoff, is_pending,
    min_line_id, ins_min_line_id, ins_balance, pat_balance, resp_party_id, resp_party_type, pat_open_credit,
    bill_created_by, cpt_created_by, billheader_created_date, billdetail_created_date, rowid, ref_rowid,
    patient_rowid
FROM (
SELECT *,
    CAST(row_number() OVER (PARTITION BY ref_id ORDER BY tran_id, sr_id, tie_from NULLS FIRST,
        allowed_amt NULLS FIRST, tie_case NULLS FIRST, cpt_descr NULLS FIRST, rowid) AS INTEGER) AS ref_rowid,
    CAST(row_number() OVER (PARTITION BY patient_id ORDER BY tran_id, sr_id, tie_from NULLS FIRST,
        allowed_amt NULLS FIRST, tie_case NULLS FIRST, cpt_descr NULLS FIRST, rowid) AS INTEGER) AS patient_rowid
FROM (
    SELECT *,
        CAST(row_number() OVER (PARTITION BY tran_id ORDER BY sr_id, tie_from NULLS FIRST, allowed_amt NULLS FIRST,
            tie_case NULLS FIRST, cpt_descr NULLS FIRST) AS INTEGER) AS rowid
    FROM joined
) numbered
) with_numbers
