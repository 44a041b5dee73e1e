-- uses: coded_lines, first_payments
-- Kaplan-Meier estimate of the share of payer lines unpaid after each number of days.
WITH watched AS (
    SELECT DISTINCT p.tran_id, p.sr_id, p.line_id, if(p.line_id = -1, 'patient', 'insurer') AS payer,
        f.first_payment IS NOT NULL AND f.first_payment <= DATE '2024-12-31' AS paid,
        greatest(0, if(paid, f.first_payment, DATE '2024-12-31') - s.shown_service_date) AS days
    FROM payer_lines p
    JOIN coded_lines s USING (tran_id, sr_id)
    LEFT JOIN first_payments f USING (tran_id, sr_id, line_id)
    WHERE s.shown_service_date <= DATE '2024-12-31'
),
steps AS (
    SELECT payer, days, count(*) AS paid_lines, (SELECT count(*) FROM watched o WHERE o.payer = w.payer AND o.days >= w.days) AS at_risk
    FROM watched w WHERE paid GROUP BY payer, days
)
SELECT CAST(days AS INT) AS days, payer, at_risk, paid_lines,
    (SELECT product(1 - o.paid_lines / o.at_risk) FROM steps o WHERE o.payer = s.payer AND o.days <= s.days) AS unpaid_share
FROM steps s
