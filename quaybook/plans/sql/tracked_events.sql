-- The events of the tracking feed that have a SKU.
-- uses: skus
SELECT * FROM case_events JOIN skus USING (case_no)
