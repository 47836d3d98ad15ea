-- uses: clean_inventory_files
SELECT * EXCLUDE (stock_alert_flag), stock_alert_flag FROM clean_inventory_files
