-- uses: line_measures
-- Per bill line: actual_date, total_balance_due, ar_30, ar_30_60, ar_60_90, ar_90.
SELECT tran_id, sr_id, actual_date, total_balance_due, ar_30, ar_30_60, ar_60_90, ar_90 FROM line_measures
