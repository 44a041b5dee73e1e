-- uses: charge_ledger
-- Write-offs per carrier.
SELECT carrier_id, insurance_carrier, CAST(sum(pat_write_off) AS DECIMAL(28, 2)) AS pat_write_off, CAST(sum(ins_write_off) AS DECIMAL(28, 2)) AS ins_write_off, CAST(sum(total_write_off) AS DECIMAL(28, 2)) AS total_write_off, CAST(sum(charges) AS DECIMAL(28, 2)) AS charges
FROM charge_ledger
GROUP BY carrier_id, insurance_carrier
