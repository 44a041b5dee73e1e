-- uses: receipt_rows
-- Receipt measures summed per receipt id (null ids form one group).
SELECT receipt_id,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS gross_revenue,
    CAST(sum(refund_amount) AS DECIMAL(28, 2)) AS refund,
    CAST(sum(v_over_paid) AS DECIMAL(28, 2)) AS over_paid,
    CAST(sum(v_rmp) AS DECIMAL(28, 2)) AS rmp,
    CAST(sum(v_adjustment_negative) AS DECIMAL(28, 2)) AS adjustment_negative
FROM receipt_rows
GROUP BY receipt_id
