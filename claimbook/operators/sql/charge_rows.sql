-- uses: charge_payer_rows, paid_per_payer_line, open_aging_balance
-- Charge rows with paid amount, open balance and the row values of every measure.
SELECT
    r.*,
    paid.amount AS paid_amount,
    aging.balance AS open_balance,
    CASE WHEN coalesce(r.line_rowid, 1) = 1 AND r.patient_rowid = 1 THEN 1 ELSE 0 END AS v_patient_count,
    CASE WHEN coalesce(r.line_rowid, 1) = 1 AND r.ref_rowid = 1 THEN 1 ELSE 0 END AS v_patient_visit_count,
    CASE WHEN NOT r.has_payer_line THEN r.billing_qty
         WHEN coalesce(r.ins_min_line_id, 0) <> 0 THEN CASE WHEN r.ins_min_line_id = r.line_id THEN r.billing_qty END
         WHEN r.min_line_id = r.line_id THEN r.billing_qty ELSE 0 END AS v_cpt_count,
    CASE WHEN r.adjustment_bill = 'Y' THEN 0
         WHEN coalesce(r.ins_min_line_id, 0) <> 0 THEN CASE WHEN r.ins_min_line_id = r.line_id THEN r.total_billing_amount END
         WHEN r.min_line_id = r.line_id THEN r.total_billing_amount ELSE 0 END AS v_charges,
    CASE WHEN r.adjustment_bill = 'Y' AND r.line_id = coalesce(r.min_line_id, -2) THEN r.total_billing_amount
         ELSE 0 END AS v_adjustment_plus,
    CASE WHEN coalesce(r.ins_min_line_id, 0) <> 0 THEN CASE WHEN r.ins_min_line_id = r.line_id THEN r.allowed_amt END
         WHEN r.min_line_id = r.line_id THEN r.allowed_amt ELSE 0 END AS v_allowed_amount,
    CASE WHEN r.line_id = -1 THEN r.adjusted_amt ELSE 0 END AS v_pat_write_off,
    CASE WHEN r.line_id <> -1 THEN r.adjusted_amt ELSE 0 END AS v_ins_write_off,
    CASE WHEN r.line_id = -1 THEN r.pat_open_credit ELSE 0 END AS v_open_credit,
    CASE WHEN r.line_id = -1 AND r.is_pending = 1 AND r.pat_balance > 0 THEN aging.balance ELSE 0 END
        AS v_pat_balance_due,
    CASE WHEN r.line_id <> -1 AND r.resp_party_id = r.ins_srid AND r.resp_party_type = r.payer_resp_party_type
              AND r.is_pending = 1 AND r.ins_balance > 0 THEN r.ins_balance ELSE 0 END AS v_ins_balance_due,
    CASE WHEN r.line_id = -1 THEN paid.amount ELSE 0 END AS v_pat_net_revenue,
    CASE WHEN r.line_id <> -1 THEN paid.amount ELSE 0 END AS v_ins_net_revenue
FROM charge_payer_rows r
LEFT JOIN paid_per_payer_line paid
    ON paid.srv_tran_id = r.tran_id AND paid.srv_sr_id = r.sr_id AND paid.line_id = r.line_id
LEFT JOIN open_aging_balance aging
    ON aging.tran_id = r.tran_id AND aging.sr_id = r.sr_id AND aging.line_id = r.line_id
