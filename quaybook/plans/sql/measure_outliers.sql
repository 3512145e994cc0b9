-- uses: case_measures
WITH centred AS (
    SELECT *, median(measured) OVER (PARTITION BY measure, vendor, final_location) AS group_median FROM case_measures
), scaled AS (
    SELECT *, coalesce(nullif(
        median(abs(measured - group_median)) OVER (PARTITION BY measure, vendor, final_location), 0), 1) AS mad
    FROM centred
)
SELECT *, 0.6745 * (measured - group_median) / mad AS robust_z FROM scaled WHERE abs(robust_z) > 3.5
