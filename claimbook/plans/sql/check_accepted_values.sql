-- uses: charge_ledger
-- Row types of the charge ledger other than 'C'.
SELECT row_type, count(*) AS n_rows FROM charge_ledger WHERE row_type IS NOT NULL AND row_type <> 'C' GROUP BY row_type
