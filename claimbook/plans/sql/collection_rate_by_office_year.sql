-- uses: charge_ledger
-- Share of charges collected per office and service year.
SELECT office_id, service_year, charges, total_net_revenue,
    CASE WHEN charges <> 0 THEN CAST(total_net_revenue AS DOUBLE) / CAST(charges AS DOUBLE) END AS collection_rate
FROM (
    SELECT office_id, CAST(year(actual_date) AS INTEGER) AS service_year, CAST(sum(charges) AS DECIMAL(28, 2)) AS charges, CAST(sum(total_net_revenue) AS DECIMAL(28, 2)) AS total_net_revenue
    FROM charge_ledger
    GROUP BY ALL
) t
