-- uses: charge_ledger
-- The ten codes with the highest charges per service year.
SELECT service_year, charge_rank, billing_id, charges
FROM (
    SELECT service_year, billing_id, charges,
        CAST(row_number() OVER (PARTITION BY service_year ORDER BY charges DESC, billing_id) AS INTEGER) AS charge_rank
    FROM (
        SELECT CAST(year(actual_date) AS INTEGER) AS service_year, billing_id,
            CAST(sum(charges) AS DECIMAL(28, 2)) AS charges
        FROM charge_ledger
        WHERE billing_id IS NOT NULL AND actual_date IS NOT NULL
        GROUP BY ALL
    ) s
    WHERE charges IS NOT NULL
) r
WHERE charge_rank <= 10
