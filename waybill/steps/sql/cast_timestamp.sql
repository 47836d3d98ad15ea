-- uses: parsed_order_rows
SELECT order_ts, placed_at FROM parsed_order_rows
