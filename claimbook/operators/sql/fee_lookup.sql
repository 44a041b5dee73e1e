-- uses: coded_lines
-- Allowed fee for the code and date, both period bounds exclusive.
SELECT x.tran_id, x.sr_id, x.fee_schedule_id, x.lookup_code, x.lookup_date, f.period_id,
    f.approved_amt AS allowed_amt
FROM coded_lines x
LEFT JOIN fee_prices f
    ON f.schedule_id = x.fee_schedule_id AND f.cpt_code = x.lookup_code
    AND x.lookup_date > f.from_date AND x.lookup_date < f.to_date
