-- Bill lines exported more than once and whether the copies are identical.
SELECT tran_id, sr_id, count(*) AS n_rows, count(DISTINCT row(tran_id, sr_id, is_pending, min_line_id, ins_min_line_id, resp_party_id, createdby_id, fee_schedule_id, form_flag, billing_id, resp_party_type, billing_amt, billing_qty, amount, total_ins_paid, total_patient_paid, total_ins_writeoff, total_patient_writeoff, ins_balance, pat_balance, pat_open_credit, service_date, created_date, line_note)) = 1 AS identical
FROM bill_lines l
GROUP BY tran_id, sr_id
HAVING count(*) > 1
