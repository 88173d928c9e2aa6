-- Orders with at least one item, all refunded (null flag as false).
SELECT order_id,
       coalesce(len(items), 0) > 0
       AND coalesce(list_bool_and(list_transform(items, lambda x: coalesce(x.refunded, false))), false) AS fully_cancelled
FROM shop_orders
