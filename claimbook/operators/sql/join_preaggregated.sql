-- uses: charge_rows
-- Each charge row with its payer line's paid amount and open aging balance.
SELECT tran_id, sr_id, line_id, paid_amount, open_balance FROM charge_rows
