-- Bills on which more was paid and written off than charged.
WITH bills AS (SELECT DISTINCT tran_id, patient_id FROM bill_headers),
paid AS (
    SELECT srv_tran_id, line_id = -1 AS by_patient, coalesce(amount, 0) - coalesce(refund_amount, 0) AS money
    FROM receipt_allocations WHERE tran_id IN (SELECT receipt_id FROM receipts WHERE payment_type <> 'A')
),
sums AS (
    SELECT tran_id, patient_id,
        coalesce((SELECT sum(amount) FROM (SELECT DISTINCT tran_id, sr_id, amount FROM bill_lines) l WHERE l.tran_id = b.tran_id), 0) AS charges,
        coalesce((SELECT sum(adjusted_amt) FROM (SELECT DISTINCT tran_id, sr_id, line_id, adjusted_amt FROM payer_lines) p WHERE p.tran_id = b.tran_id), 0) AS written_off,
        coalesce((SELECT sum(money) FROM paid WHERE srv_tran_id = b.tran_id AND by_patient), 0) AS pat_paid,
        coalesce((SELECT sum(money) FROM paid WHERE srv_tran_id = b.tran_id AND by_patient IS NOT TRUE), 0) AS ins_paid
    FROM bills b
)
SELECT *, pat_paid + ins_paid + written_off - charges AS credit FROM sums WHERE pat_paid + ins_paid + written_off > charges
