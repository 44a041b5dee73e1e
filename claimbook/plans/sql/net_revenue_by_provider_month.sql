-- uses: charge_ledger
-- Charges, write-offs and net revenue per provider and service month.
SELECT doctor_id, provider, date_trunc('month', actual_date)::DATE AS service_month,
    CAST(sum(charges) AS DECIMAL(28, 2)) AS charges, CAST(sum(total_write_off) AS DECIMAL(28, 2)) AS total_write_off, CAST(sum(pat_net_revenue) AS DECIMAL(28, 2)) AS pat_net_revenue, CAST(sum(ins_net_revenue) AS DECIMAL(28, 2)) AS ins_net_revenue, CAST(sum(total_net_revenue) AS DECIMAL(28, 2)) AS total_net_revenue
FROM charge_ledger
GROUP BY ALL
