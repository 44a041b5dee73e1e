-- uses: charge_ledger
-- Units, charges and allowed amounts per code.
SELECT billing_id, cpt_descr, CAST(sum(cpt_count) AS DECIMAL(28, 2)) AS cpt_count, CAST(sum(charges) AS DECIMAL(28, 2)) AS charges, CAST(sum(adjustment_plus) AS DECIMAL(28, 2)) AS adjustment_plus, CAST(sum(allowed_amount) AS DECIMAL(28, 2)) AS allowed_amount
FROM charge_ledger
GROUP BY billing_id, cpt_descr
