-- uses: line_measures
-- Per bill line: pat_balance_due, ins_balance_due, total_balance_due.
SELECT tran_id, sr_id, pat_balance_due, ins_balance_due, total_balance_due FROM line_measures
