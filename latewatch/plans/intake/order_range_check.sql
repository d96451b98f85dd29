SELECT order_id, field_name, error_type, if(error_type LIKE '%_than_equal', value, NULL) AS bad_value,
       count(*) OVER (PARTITION BY order_id)::INTEGER AS n_order_errors
FROM order_fields
WHERE error_type IS NOT NULL
