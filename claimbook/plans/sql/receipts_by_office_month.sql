-- uses: receipt_ledger
-- Receipt money per office and receipt month.
SELECT office_id, office, date_trunc('month', actual_date)::DATE AS receipt_month,
    CAST(sum(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue, CAST(sum(refund) AS DECIMAL(28, 2)) AS refund, CAST(sum(over_paid) AS DECIMAL(28, 2)) AS over_paid, CAST(sum(rmp) AS DECIMAL(28, 2)) AS rmp, CAST(sum(adjustment_negative) AS DECIMAL(28, 2)) AS adjustment_negative
FROM receipt_ledger
GROUP BY ALL
