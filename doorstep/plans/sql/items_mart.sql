SELECT CAST(year(created_date) AS INTEGER) AS year, CAST(month(created_date) AS INTEGER) AS month,
       CAST((day(created_date) - 1) // 7 + 1 AS INTEGER) AS week_in_month,
       CAST(day(created_date) AS INTEGER) AS day, created_date, city, store_id, store_name, store_address,
       item_category, item_id, item_title,
       CAST(round(sum(gross_quantity), 2) AS DECIMAL(15,2)) AS items_qty_gross,
       CAST(round(sum(canceled_quantity), 2) AS DECIMAL(15,2)) AS items_qty_canceled,
       CAST(round(sum(net_quantity), 2) AS DECIMAL(15,2)) AS items_qty_net,
       CAST(count(DISTINCT order_id) AS INTEGER) AS orders_with_item,
       CAST(count(DISTINCT CASE WHEN has_cancellation THEN order_id END) AS INTEGER) AS orders_with_item_cancellation,
       CAST(CAST(sign(sum(before_u)) * ((abs(sum(before_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue_before_discounts,
       CAST(CAST(sign(sum(after_item_u)) * ((abs(sum(after_item_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue_after_item_discount,
       CAST(CAST(sign(sum(after_order_u)) * ((abs(sum(after_order_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue_after_order_discount
FROM enriched_u
GROUP BY created_date, city, store_id, store_name, store_address, item_category, item_id, item_title
