-- uses: code_tolerances, invoice_validation, search_outcomes
SELECT t.*, match_status AS default_status, if(found AND pkg_status = 'PASS', 'PASS', 'FAIL') AS profile_status,
    default_status <> profile_status AS changed
FROM code_tolerances t JOIN invoice_validation USING (invoice_code)
LEFT JOIN search_outcomes s ON s.invoice_code = t.invoice_code AND attempt = 'PROFILE'
