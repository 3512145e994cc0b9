-- The weight and the volume of each master case, one row each, where they are given.
-- uses: master_cases
SELECT sku, measure, vendor, final_location, measured FROM master_cases UNPIVOT (measured FOR measure IN (gw, cbm))
