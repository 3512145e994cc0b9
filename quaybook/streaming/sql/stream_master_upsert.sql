-- uses: case_states
SELECT * EXCLUDE (state_no, is_last) FROM case_states WHERE is_last
