-- uses: per_receipt_measures
-- Per receipt id: gross_revenue, refund.
SELECT receipt_id, gross_revenue, refund FROM per_receipt_measures
