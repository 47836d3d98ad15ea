-- uses: fill_missing_stock
SELECT stock_level, on_hand = 0 AS stock_alert_flag FROM fill_missing_stock
