-- uses: line_measures
-- Per bill line: pat_net_revenue, ins_net_revenue, total_net_revenue.
SELECT tran_id, sr_id, pat_net_revenue, ins_net_revenue, total_net_revenue FROM line_measures
