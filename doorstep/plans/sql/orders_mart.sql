SELECT dt, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day,
       city, store_id, store_name,
       CAST(CAST(turnover_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS turnover,
       CAST(CAST(revenue_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS revenue,
       CAST(CAST(profit_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS profit,
       CAST(CAST(cost_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS delivery_cost,
       CAST(orders_created AS INTEGER) AS orders_created,
       CAST(orders_delivered AS INTEGER) AS orders_delivered,
       CAST(orders_canceled AS INTEGER) AS orders_canceled,
       CAST(cancels_after_delivery AS INTEGER) AS cancels_after_delivery,
       CAST(cancels_service_side AS INTEGER) AS cancels_service_side,
       CAST(buyers AS INTEGER) AS buyers,
       CAST(CAST(avg_check_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS avg_check,
       CAST(orders_per_buyer_int AS DECIMAL(10,2)) AS orders_per_buyer,
       CAST(CAST(revenue_per_buyer_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS revenue_per_buyer,
       CAST(orders_with_driver_change AS INTEGER) AS orders_with_driver_change,
       CAST(active_couriers AS INTEGER) AS active_couriers
FROM store_day_cents
