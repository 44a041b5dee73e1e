-- Charges, write-offs and payments of each month, and the balance of everything up to its end.
WITH lines AS (SELECT DISTINCT tran_id, sr_id, amount, CAST(created_date AS DATE) AS day FROM bill_lines),
moves AS (
    SELECT tran_id, day, amount AS charge, 0 AS write_off, 0 AS payment FROM lines
    UNION ALL
    SELECT tran_id, day, 0, adjusted_amt, 0
    FROM (SELECT DISTINCT tran_id, sr_id, line_id, adjusted_amt FROM payer_lines) p JOIN lines USING (tran_id, sr_id)
    UNION ALL
    SELECT a.srv_tran_id, p.day, 0, 0, coalesce(a.amount, 0) - coalesce(a.refund_amount, 0)
    FROM receipt_allocations a
    JOIN (SELECT tran_id, srv_tran_id, srv_sr_id, line_id, min(posted_date) AS day FROM allocation_postings GROUP BY ALL) p
        USING (tran_id, srv_tran_id, srv_sr_id, line_id)
    WHERE p.day IS NOT NULL AND a.tran_id IN (SELECT receipt_id FROM receipts WHERE payment_type <> 'A')
),
placed AS (SELECT office_id, m.* FROM moves m JOIN bill_headers USING (tran_id)),
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m))
SELECT o.office_id, m.month_end,
    CAST(coalesce(sum(charge) FILTER (last_day(day) = m.month_end), 0) AS DECIMAL(28, 2)) AS charges,
    CAST(coalesce(sum(write_off) FILTER (last_day(day) = m.month_end), 0) AS DECIMAL(28, 2)) AS write_offs,
    CAST(coalesce(sum(payment) FILTER (last_day(day) = m.month_end), 0) AS DECIMAL(28, 2)) AS payments,
    CAST(coalesce(sum(charge), 0) - coalesce(sum(write_off), 0) - coalesce(sum(payment), 0) AS DECIMAL(28, 2)) AS balance
FROM (SELECT DISTINCT office_id FROM bill_headers) o CROSS JOIN months m
LEFT JOIN placed p ON p.office_id IS NOT DISTINCT FROM o.office_id AND p.day <= m.month_end
GROUP BY ALL
