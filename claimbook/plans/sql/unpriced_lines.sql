-- uses: priced_lines
-- Billing lines without allowed amount and why the fee lookup failed.
SELECT x.tran_id, x.sr_id, x.fee_schedule_id, x.lookup_code, x.lookup_date,
    CASE WHEN x.fee_schedule_id IS NULL THEN 'no schedule'
         WHEN x.lookup_date IS NULL THEN 'no date'
         WHEN NOT EXISTS (SELECT 1 FROM fee_prices f WHERE f.schedule_id = x.fee_schedule_id
                          AND f.cpt_code = x.lookup_code) THEN 'code not priced'
         WHEN x.period_id IS NULL THEN 'outside periods'
         ELSE 'price null' END AS reason
FROM priced_lines x
WHERE x.allowed_amt IS NULL
