-- uses: charge_ledger
-- Charges, patients, visits and net revenue per referral source.
SELECT ref_party_id, referral_source, CAST(sum(charges) AS DECIMAL(28, 2)) AS charges,
    CAST(sum(patient_count) AS BIGINT) AS patient_count, CAST(sum(patient_visit_count) AS BIGINT) AS patient_visit_count,
    CAST(sum(total_net_revenue) AS DECIMAL(28, 2)) AS total_net_revenue
FROM charge_ledger
GROUP BY ALL
