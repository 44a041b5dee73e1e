-- uses: final_ledger
-- Day-by-day ledger totals per side.
SELECT actual_date, row_type, count(*) AS ledger_rows,
    CAST(sum(charges) AS DECIMAL(28, 2)) AS charges, CAST(sum(allowed_amount) AS DECIMAL(28, 2)) AS allowed_amount, CAST(sum(total_write_off) AS DECIMAL(28, 2)) AS total_write_off, CAST(sum(total_net_revenue) AS DECIMAL(28, 2)) AS total_net_revenue, CAST(sum(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue, CAST(sum(refund) AS DECIMAL(28, 2)) AS refund, CAST(sum(rmp) AS DECIMAL(28, 2)) AS rmp
FROM final_ledger
GROUP BY ALL
