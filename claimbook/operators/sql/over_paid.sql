-- uses: per_receipt_measures
-- Per receipt id: over_paid.
SELECT receipt_id, over_paid FROM per_receipt_measures
