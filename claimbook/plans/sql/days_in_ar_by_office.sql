-- uses: charge_ledger
-- Days in accounts receivable per office: balance due over average daily charges of the last 90 days.
SELECT office_id, office, total_balance_due, recent_charges,
    CASE WHEN CAST(recent_charges AS DOUBLE) / 90.0 > 0
         THEN CAST(total_balance_due AS DOUBLE) / (CAST(recent_charges AS DOUBLE) / 90.0) END AS days_in_ar
FROM (
    SELECT office_id, office,
        CAST(sum(total_balance_due) AS DECIMAL(28, 2)) AS total_balance_due,
        CAST(sum(CASE WHEN actual_date > current_date - 90 AND actual_date <= current_date THEN charges END)
            AS DECIMAL(28, 2)) AS recent_charges
    FROM charge_ledger
    GROUP BY office_id, office
) t
