-- Bill lines joined to their headers.
SELECT h.tran_id, l.sr_id, h.bill_no, h.patient_id, h.ref_id, h.service_from, h.adjustment_bill,
    l.billing_id, l.service_date, l.amount
FROM bill_headers h
JOIN bill_lines l ON l.tran_id = h.tran_id
