SELECT order_id, probability AS delay_probability
FROM all_orders
LEFT JOIN (
    SELECT order_id,
           1 / (1 + exp(-(0.002e0 * order_qty + 0.08 * lead_time_days - 2.5 * vendor_reliability_score
                          - 0.12 * days_until_due + 2 * historical_delay_rate - 0.15 * inventory_buffer_days)))
               AS probability
    FROM valid_orders
) USING (order_id)
