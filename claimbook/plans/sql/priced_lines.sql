-- Billing lines (before numbering) with their lookup values and fee period.
SELECT h.tran_id, l.sr_id, l.form_flag, l.fee_schedule_id,
    CASE WHEN l.form_flag = 'U' THEN c.billing_id ELSE l.billing_id END AS billing_id,
    coalesce(l.billing_id, c.billing_id) AS lookup_code,
    coalesce(l.service_date, h.service_from) AS lookup_date,
    p.descr AS cpt_descr, f.period_id, f.approved_amt AS allowed_amt
FROM bill_headers h
JOIN bill_lines l ON l.tran_id = h.tran_id
LEFT JOIN case_codes c ON c.tran_id = l.tran_id AND c.sr_id = l.sr_id
JOIN procedure_codes p ON p.billing_id = coalesce(l.billing_id, c.billing_id)
LEFT JOIN fee_prices f
    ON f.schedule_id = l.fee_schedule_id AND f.cpt_code = coalesce(l.billing_id, c.billing_id)
    AND coalesce(l.service_date, h.service_from) > f.from_date
    AND coalesce(l.service_date, h.service_from) < f.to_date
