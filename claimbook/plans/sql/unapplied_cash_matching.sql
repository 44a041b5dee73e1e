-- uses: open_aging_balance, coded_lines
-- Overlaps of each patient's unapplied receipts and open balances, both laid end to end from the oldest.
WITH single AS (SELECT * FROM (SELECT DISTINCT * FROM receipts) QUALIFY count(*) OVER (PARTITION BY receipt_id) = 1 AND receipt_id IS NOT NULL),
cash AS (
    SELECT patient_id, receipt_id, unapply_amount AS money,
        sum(unapply_amount) OVER (PARTITION BY patient_id ORDER BY receipt_date NULLS LAST, receipt_id) AS upto
    FROM single
    WHERE paid_by = 'P' AND payment_type IS DISTINCT FROM 'A' AND unapply_amount > 0
),
pending AS (
    SELECT DISTINCT h.patient_id, l.tran_id, l.sr_id, b.balance, s.shown_service_date AS served
    FROM bill_lines l
    JOIN bill_headers h USING (tran_id)
    JOIN (SELECT DISTINCT tran_id, sr_id, shown_service_date FROM coded_lines) s USING (tran_id, sr_id)
    JOIN open_aging_balance b ON b.tran_id = l.tran_id AND b.sr_id = l.sr_id AND b.line_id = -1
    JOIN payer_lines p ON p.tran_id = l.tran_id AND p.sr_id = l.sr_id AND p.line_id = -1
    WHERE l.is_pending = 1 AND l.pat_balance > 0
),
owed AS (SELECT *, sum(balance) OVER (PARTITION BY patient_id ORDER BY served NULLS LAST, tran_id, sr_id) AS upto FROM pending)
SELECT c.patient_id, receipt_id, tran_id, sr_id,
    CAST(least(c.upto, o.upto) - greatest(c.upto - money, o.upto - balance) AS DECIMAL(28, 2)) AS applied_amount
FROM cash c JOIN owed o ON c.patient_id = o.patient_id AND least(c.upto, o.upto) > greatest(c.upto - money, o.upto - balance)
