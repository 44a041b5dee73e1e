-- uses: charge_rows
-- Every charge measure per bill line, with its AR buckets on today's date.
SELECT *,
    CAST(CASE WHEN date_diff('day', actual_date, current_date) <= 30 THEN total_balance_due ELSE 0 END AS DECIMAL(28, 2)) AS ar_30,
    CAST(CASE WHEN date_diff('day', actual_date, current_date) > 30
              AND date_diff('day', actual_date, current_date) <= 60 THEN total_balance_due ELSE 0 END AS DECIMAL(28, 2)) AS ar_30_60,
    CAST(CASE WHEN date_diff('day', actual_date, current_date) > 60
              AND date_diff('day', actual_date, current_date) <= 90 THEN total_balance_due ELSE 0 END AS DECIMAL(28, 2)) AS ar_60_90,
    CAST(CASE WHEN date_diff('day', actual_date, current_date) > 90 THEN total_balance_due ELSE 0 END AS DECIMAL(28, 2)) AS ar_90
FROM (
    SELECT tran_id, sr_id, max(service_date) AS actual_date,
        CAST(sum(v_patient_count) AS BIGINT) AS patient_count,
        CAST(sum(v_patient_visit_count) AS BIGINT) AS patient_visit_count,
        CAST(sum(v_cpt_count) AS DECIMAL(28, 2)) AS cpt_count,
        CAST(sum(v_charges) AS DECIMAL(28, 2)) AS charges,
        CAST(sum(v_adjustment_plus) AS DECIMAL(28, 2)) AS adjustment_plus,
        CAST(sum(v_allowed_amount) AS DECIMAL(28, 2)) AS allowed_amount,
        CAST(sum(v_pat_write_off) AS DECIMAL(28, 2)) AS pat_write_off,
        CAST(sum(v_ins_write_off) AS DECIMAL(28, 2)) AS ins_write_off,
        CAST(sum(v_pat_write_off) + sum(v_ins_write_off) AS DECIMAL(28, 2)) AS total_write_off,
        CAST(sum(v_open_credit) AS DECIMAL(28, 2)) AS open_credit,
        CAST(sum(v_pat_balance_due) AS DECIMAL(28, 2)) AS pat_balance_due,
        CAST(sum(v_ins_balance_due) AS DECIMAL(28, 2)) AS ins_balance_due,
        CAST(sum(v_pat_balance_due) + sum(v_ins_balance_due) AS DECIMAL(28, 2)) AS total_balance_due,
        CAST(sum(v_pat_net_revenue) AS DECIMAL(28, 2)) AS pat_net_revenue,
        CAST(sum(v_ins_net_revenue) AS DECIMAL(28, 2)) AS ins_net_revenue,
        CAST(sum(v_pat_net_revenue) + sum(v_ins_net_revenue) AS DECIMAL(28, 2)) AS total_net_revenue
    FROM charge_rows
    GROUP BY tran_id, sr_id
) per_line
