-- uses: receipt_ledger
-- Unapplied insurance money per carrier and plan.
SELECT carrier_id, insurance_carrier, plan_id, insurance_plan, CAST(sum(rmp) AS DECIMAL(28, 2)) AS rmp, CAST(sum(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue
FROM receipt_ledger
GROUP BY carrier_id, insurance_carrier, plan_id, insurance_plan
