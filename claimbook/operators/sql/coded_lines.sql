-- Header x line x case code with shown and lookup values.
SELECT h.*, l.sr_id, l.fee_schedule_id, l.form_flag, l.billing_id AS line_billing_id,
    l.service_date AS line_service_date, l.amount, l.created_date AS line_created_date,
    l.createdby_id AS line_createdby_id, c.billing_id AS case_billing_id,
    CASE WHEN l.form_flag = 'U' THEN l.service_date ELSE h.service_from END AS shown_service_date,
    CASE WHEN l.form_flag = 'U' THEN c.billing_id ELSE l.billing_id END AS shown_billing_id,
    coalesce(l.billing_id, c.billing_id) AS lookup_code,
    coalesce(l.service_date, h.service_from) AS lookup_date
FROM bill_headers h
JOIN bill_lines l ON l.tran_id = h.tran_id
LEFT JOIN case_codes c ON c.tran_id = l.tran_id AND c.sr_id = l.sr_id
