SELECT order_id, lineitem_id, option_price, option_quantity, option_revenue::DOUBLE AS option_revenue,
    coalesce(option_price < 0, false)::INT AS is_discount_option
FROM $options
