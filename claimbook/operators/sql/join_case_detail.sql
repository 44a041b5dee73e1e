-- Each bill line with its case codes, or once without.
SELECT l.tran_id, l.sr_id, l.billing_id AS line_billing_id, c.billing_id AS case_billing_id
FROM bill_lines l
LEFT JOIN case_codes c ON c.tran_id = l.tran_id AND c.sr_id = l.sr_id
