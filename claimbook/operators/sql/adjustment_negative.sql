-- uses: per_receipt_measures
-- Per receipt id: adjustment_negative.
SELECT receipt_id, adjustment_negative FROM per_receipt_measures
