-- uses: billing_lines, join_payer_lines, charges
-- Bill lines by where their amount ends on the way into the ledger.
WITH lines AS (SELECT tran_id, sr_id, max(amount) AS amount, any_value(coalesce(nullif(ins_min_line_id, 0), min_line_id)) AS first_line FROM bill_lines GROUP BY ALL),
counted AS (
    SELECT l.tran_id, l.sr_id, l.amount, count(p.tran_id) AS n
    FROM lines l LEFT JOIN join_payer_lines p ON p.tran_id = l.tran_id AND p.sr_id = l.sr_id AND p.line_id = l.first_line
    GROUP BY ALL
),
fated AS (
    SELECT l.amount, c.charges AS in_ledger,
        CASE WHEN l.tran_id NOT IN (SELECT tran_id FROM bill_headers) THEN 'no bill'
            WHEN (l.tran_id, l.sr_id) NOT IN (SELECT (tran_id, sr_id) FROM billing_lines) THEN 'unknown code'
            WHEN l.tran_id NOT IN (SELECT tran_id FROM bill_headers WHERE patient_id IN (SELECT id FROM patients)) THEN 'unknown patient'
            WHEN l.tran_id IN (SELECT tran_id FROM bill_headers WHERE adjustment_bill = 'Y') THEN 'adjustment bill'
            WHEN (l.tran_id, l.sr_id) NOT IN (SELECT (tran_id, sr_id) FROM payer_lines) THEN 'no payer line'
            WHEN n = 0 THEN 'no charge line' WHEN n = 1 THEN 'charged' ELSE 'doubled' END AS fate
    FROM counted l LEFT JOIN charges c ON c.tran_id = l.tran_id AND c.sr_id = l.sr_id
)
SELECT f.fate, count(x.fate) AS line_count, coalesce(sum(amount), 0) AS line_amount, coalesce(sum(in_ledger), 0) AS ledger_charges,
    coalesce(sum(in_ledger), 0) - coalesce(sum(amount), 0) AS difference
FROM unnest(['no bill', 'unknown code', 'unknown patient', 'adjustment bill', 'no payer line', 'no charge line', 'charged', 'doubled']) f(fate)
LEFT JOIN fated x ON x.fate = f.fate
GROUP BY f.fate
