-- Bill headers without any exported line.
SELECT tran_id, bill_no, patient_id, office_id, service_from, total_amt
FROM bill_headers h
WHERE NOT EXISTS (SELECT 1 FROM bill_lines l WHERE l.tran_id = h.tran_id)
