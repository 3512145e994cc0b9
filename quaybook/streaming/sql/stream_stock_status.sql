-- uses: stock_onhand_summary
SELECT case_no, in_count, first_in, last_seen, status FROM stock_onhand_summary
