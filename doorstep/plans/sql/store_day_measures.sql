-- Order and store-day measures over the loaded warehouse (appended to
-- loaded_warehouse.sql).  Money is exact integer arithmetic in units of
-- 1e-13: quantity in thousandths x price in cents x each discount factor in
-- ten-thousandths.  Rounding to cents is half away from zero on integers.
, line_units AS (
    SELECT l.order_id, l.item_id, o.paid_at,
           CAST(greatest(coalesce(l.item_quantity, 0) - coalesce(l.item_canceled_quantity, 0), 0) * 1000 AS HUGEINT)
             * CAST((CASE WHEN coalesce(l.item_replaced_id, 0) <> 0 THEN r.item_price ELSE i.item_price END) * 100
                    AS HUGEINT)
             * CAST((100 - coalesce(l.item_discount, 0)) * 100 AS HUGEINT)
             * CAST((100 - coalesce(o.order_discount, 0)) * 100 AS HUGEINT) AS amount_u
    FROM w_order_to_item l
    JOIN w_orders o ON o.order_id = l.order_id
    JOIN w_items i ON i.item_id = l.item_id
    LEFT JOIN w_items r ON r.item_id = l.item_replaced_id AND coalesce(l.item_replaced_id, 0) <> 0
),
order_units AS (
    SELECT order_id,
           sum(amount_u) AS turnover_u,
           sum(CASE WHEN paid_at IS NOT NULL THEN amount_u ELSE 0 END) AS revenue_u
    FROM line_units GROUP BY order_id
),
dsum AS (
    SELECT order_id, max(delivered_at) AS last_delivered_at, count(DISTINCT driver_id) AS drivers_cnt
    FROM w_delivery GROUP BY order_id
),
couriers AS (
    SELECT CAST(o.created_at AS DATE) AS dt, o.store_id, s.store_city AS city,
           count(DISTINCT d.driver_id) AS active_couriers
    FROM w_delivery d
    JOIN w_orders o ON o.order_id = d.order_id
    JOIN w_store s ON s.store_id = o.store_id
    WHERE d.delivered_at IS NOT NULL
    GROUP BY 1, 2, 3
),
base AS (
    SELECT m.order_id, CAST(o.created_at AS DATE) AS dt, o.store_id, s.store_name, s.store_city AS city, o.user_id,
           m.turnover_u, m.revenue_u,
           CAST(coalesce(o.delivery_cost, 0) * 100 AS HUGEINT) * CAST(100000000000 AS HUGEINT) AS cost_u,
           o.paid_at IS NOT NULL AS is_paid,
           ds.last_delivered_at IS NOT NULL AS is_delivered,
           o.canceled_at IS NOT NULL AS is_canceled,
           coalesce(o.canceled_at IS NOT NULL AND ds.last_delivered_at IS NOT NULL
                    AND o.canceled_at > ds.last_delivered_at, false) AS canceled_after_delivery,
           coalesce(o.canceled_at_full IS NOT NULL AND ds.last_delivered_at IS NOT NULL
                    AND o.canceled_at_full > ds.last_delivered_at, false) AS canceled_after_delivery_exact,
           coalesce(o.canceled_at IS NOT NULL
                    AND o.order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'), false)
             AS service_side_cancel,
           coalesce(ds.drivers_cnt, 0) > 1 AS driver_change
    FROM order_units m
    JOIN w_orders o ON o.order_id = m.order_id
    LEFT JOIN dsum ds ON ds.order_id = m.order_id
    LEFT JOIN w_store s ON s.store_id = o.store_id
),
store_days AS (
    SELECT b.dt, b.city, b.store_id, b.store_name,
           sum(turnover_u) AS turnover_u, sum(revenue_u) AS revenue_u, sum(cost_u) AS cost_u,
           count(*) AS orders_created,
           count(*) FILTER (WHERE is_delivered) AS orders_delivered,
           count(*) FILTER (WHERE is_canceled) AS orders_canceled,
           count(*) FILTER (WHERE canceled_after_delivery) AS cancels_after_delivery,
           count(*) FILTER (WHERE canceled_after_delivery_exact) AS cancels_after_delivery_exact,
           count(*) FILTER (WHERE service_side_cancel) AS cancels_service_side,
           count(DISTINCT user_id) AS buyers,
           count(*) FILTER (WHERE is_paid) AS paid_orders,
           count(*) FILTER (WHERE driver_change) AS orders_with_driver_change
    FROM base b GROUP BY b.dt, b.city, b.store_id, b.store_name
),
store_day_cents AS (
    SELECT sd.*, coalesce(c.active_couriers, 0) AS active_couriers,
           sign(turnover_u) * ((abs(turnover_u) + 50000000000) // 100000000000) AS turnover_c,
           sign(revenue_u) * ((abs(revenue_u) + 50000000000) // 100000000000) AS revenue_c,
           sign(revenue_u - cost_u) * ((abs(revenue_u - cost_u) + 50000000000) // 100000000000) AS profit_c,
           cost_u // 100000000000 AS cost_c,
           CASE WHEN paid_orders = 0 THEN 0
                ELSE sign(revenue_u) * ((2 * abs(revenue_u) + paid_orders * 100000000000)
                                        // (2 * paid_orders * 100000000000)) END AS avg_check_c,
           CASE WHEN buyers = 0 THEN 0
                ELSE sign(revenue_u) * ((2 * abs(revenue_u) + buyers * 100000000000)
                                        // (2 * buyers * 100000000000)) END AS revenue_per_buyer_c,
           CASE WHEN buyers = 0 THEN 0 ELSE orders_created // buyers END AS orders_per_buyer_int,
           CASE WHEN buyers = 0 THEN 0 ELSE (200 * orders_created + buyers) // (2 * buyers) END AS orders_per_buyer_c
    FROM store_days sd
    LEFT JOIN couriers c ON c.dt = sd.dt AND c.store_id = sd.store_id AND c.city = sd.city
)
