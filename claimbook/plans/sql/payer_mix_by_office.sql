-- uses: charge_ledger
-- Charges per office and carrier and their share of the office.
SELECT office_id, carrier_id, insurance_carrier, charges,
    CASE WHEN sum(charges) OVER (PARTITION BY office_id) <> 0
         THEN CAST(charges AS DOUBLE) / CAST(sum(charges) OVER (PARTITION BY office_id) AS DOUBLE) END AS share
FROM (
    SELECT office_id, carrier_id, insurance_carrier, CAST(sum(charges) AS DECIMAL(28, 2)) AS charges
    FROM charge_ledger
    GROUP BY ALL
) t
