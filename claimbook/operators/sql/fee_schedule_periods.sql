-- Prices with the validity period of their schedule.
SELECT schedule_id, period_id, cpt_code, from_date, to_date, approved_amt FROM fee_prices
