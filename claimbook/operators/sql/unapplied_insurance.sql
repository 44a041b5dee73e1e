-- uses: per_receipt_measures
-- Per receipt id: rmp.
SELECT receipt_id, rmp FROM per_receipt_measures
