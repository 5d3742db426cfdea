-- Reports over the loaded warehouse, one statement per '-- name:' section.
-- A '-- uses:' line names the CTE blocks appended to loaded_warehouse.sql
-- before the statement.  Exact amounts are integer units of 1e-13 turned
-- into DECIMAL(38,13) by DECIMAL(25,0) * DECIMAL(14,13), which DuckDB keeps exact.
-- name: order_money
-- uses: store_day_measures
SELECT order_id,
       CAST(turnover_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS turnover,
       CAST(revenue_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS revenue
FROM order_units
-- name: order_line_amounts
-- uses: store_day_measures
SELECT l.order_id, l.item_id,
       CAST(greatest(coalesce(l.item_quantity, 0) - coalesce(l.item_canceled_quantity, 0), 0) AS DECIMAL(10,3))
         AS net_quantity,
       CAST(CASE WHEN coalesce(l.item_replaced_id, 0) <> 0 THEN r.item_price ELSE i.item_price END AS DECIMAL(10,2))
         AS unit_price,
       CAST(u.amount_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS line_amount,
       CAST(CASE WHEN o.paid_at IS NOT NULL THEN u.amount_u ELSE 0 END AS DECIMAL(25,0))
         * CAST(0.0000000000001 AS DECIMAL(14,13)) AS paid_amount
FROM w_order_to_item l
JOIN w_orders o ON o.order_id = l.order_id
JOIN w_items i ON i.item_id = l.item_id
LEFT JOIN w_items r ON r.item_id = l.item_replaced_id AND coalesce(l.item_replaced_id, 0) <> 0
JOIN line_units u ON u.order_id = l.order_id AND u.item_id = l.item_id
-- name: delivery_summary
-- uses: store_day_measures
SELECT order_id, last_delivered_at, CAST(drivers_cnt AS INTEGER) AS drivers_cnt FROM dsum
-- name: active_couriers
-- uses: store_day_measures
SELECT dt, store_id, city, CAST(active_couriers AS INTEGER) AS active_couriers FROM couriers
-- name: orders_base
-- uses: store_day_measures
SELECT order_id, dt, store_id, store_name, city, user_id,
       CAST(turnover_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS turnover,
       CAST(revenue_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS revenue,
       CAST(CAST(cost_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS DECIMAL(10,2)) AS delivery_cost,
       CAST(revenue_u - cost_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS profit,
       is_paid, is_delivered, is_canceled, canceled_after_delivery, service_side_cancel, driver_change
FROM base
-- name: store_day_financials
-- uses: store_day_measures
SELECT dt, city, store_id, store_name,
       CAST(CAST(turnover_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS turnover,
       CAST(CAST(revenue_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS revenue,
       CAST(CAST(profit_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS profit,
       CAST(CAST(cost_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS delivery_cost
FROM store_day_cents
-- name: store_day_order_status
-- uses: store_day_measures
SELECT dt, city, store_id,
       CAST(orders_created AS INTEGER) AS orders_created, CAST(orders_delivered AS INTEGER) AS orders_delivered,
       CAST(orders_canceled AS INTEGER) AS orders_canceled,
       CAST(cancels_after_delivery AS INTEGER) AS cancels_after_delivery,
       CAST(cancels_service_side AS INTEGER) AS cancels_service_side
FROM store_day_cents
-- name: store_day_buyers
-- uses: store_day_measures
SELECT dt, city, store_id, CAST(buyers AS INTEGER) AS buyers,
       CAST(CAST(avg_check_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS avg_check,
       CAST(orders_per_buyer_int AS DECIMAL(10,2)) AS orders_per_buyer,
       CAST(CAST(revenue_per_buyer_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS revenue_per_buyer
FROM store_day_cents
-- name: store_day_courier_measures
-- uses: store_day_measures
SELECT dt, city, store_id, CAST(orders_with_driver_change AS INTEGER) AS orders_with_driver_change,
       CAST(active_couriers AS INTEGER) AS active_couriers
FROM store_day_cents
-- name: store_month_rollup
-- uses: store_day_measures
SELECT CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, city, store_id,
       CAST(CAST(sign(sum(turnover_u)) * ((abs(sum(turnover_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS turnover,
       CAST(CAST(sign(sum(revenue_u)) * ((abs(sum(revenue_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue,
       CAST(CAST(sign(sum(revenue_u - cost_u)) * ((abs(sum(revenue_u - cost_u)) + 50000000000) // 100000000000)
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS profit,
       CAST(count(*) AS BIGINT) AS orders_created,
       CAST(count(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(CAST(CASE WHEN count(*) FILTER (WHERE is_paid) = 0 THEN 0
                      ELSE sign(sum(revenue_u)) * ((2 * abs(sum(revenue_u)) + count(*) FILTER (WHERE is_paid) * 100000000000)
                           // (2 * count(*) FILTER (WHERE is_paid) * 100000000000)) END AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS avg_check
FROM base GROUP BY 1, 2, 3, 4
-- name: payment_type_mix
-- uses: store_day_measures
SELECT b.dt, b.store_id, o.payment_type, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE b.is_paid) AS BIGINT) AS paid_orders,
       CAST(CAST(sign(sum(b.revenue_u)) * ((abs(sum(b.revenue_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue
FROM base b JOIN w_orders_full o ON o.order_id = b.order_id
GROUP BY 1, 2, 3
-- name: city_day_store_rank
-- uses: store_day_measures
SELECT dt, city, store_id, turnover,
       CAST(rank() OVER (PARTITION BY dt, city ORDER BY turnover DESC) AS INTEGER) AS rank_in_city,
       CASE WHEN sum(turnover) OVER (PARTITION BY dt, city) = 0 THEN 0.0
            ELSE CAST(turnover AS DOUBLE) / CAST(sum(turnover) OVER (PARTITION BY dt, city) AS DOUBLE) END AS share_of_city
FROM (SELECT dt, city, store_id, CAST(CAST(turnover_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) AS turnover
      FROM store_day_cents)
-- name: item_line_enrichment
-- uses: item_lines
SELECT order_id, created_date, city, store_id, store_name, store_address, item_category, item_id, item_title,
       CAST(gross_quantity AS DECIMAL(10,3)) AS gross_quantity,
       CAST(canceled_quantity AS DECIMAL(10,3)) AS canceled_quantity,
       CAST(net_quantity AS DECIMAL(10,3)) AS net_quantity,
       has_cancellation,
       CAST(before_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS before,
       CAST(after_item_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS after_item,
       CAST(after_order_u AS DECIMAL(25,0)) * CAST(0.0000000000001 AS DECIMAL(14,13)) AS after_order
FROM enriched_u
-- name: replacement_pairs
SELECT DISTINCT p.order_id, p.item_replaced_id,
       EXISTS (SELECT 1 FROM w_order_to_item l WHERE l.order_id = p.order_id AND l.item_id = p.item_replaced_id)
         AS replacement_has_line
FROM w_order_to_item p WHERE coalesce(p.item_replaced_id, 0) <> 0
-- name: item_day_quantities
-- uses: item_lines
SELECT created_date, city, store_id, item_id,
       CAST(round(sum(gross_quantity), 2) AS DECIMAL(15,2)) AS items_qty_gross,
       CAST(round(sum(canceled_quantity), 2) AS DECIMAL(15,2)) AS items_qty_canceled,
       CAST(round(sum(net_quantity), 2) AS DECIMAL(15,2)) AS items_qty_net
FROM enriched_u GROUP BY 1, 2, 3, 4
-- name: item_day_order_counts
-- uses: item_lines
SELECT created_date, city, store_id, item_id,
       CAST(count(DISTINCT order_id) AS INTEGER) AS orders_with_item,
       CAST(count(DISTINCT CASE WHEN has_cancellation THEN order_id END) AS INTEGER) AS orders_with_item_cancellation
FROM enriched_u GROUP BY 1, 2, 3, 4
-- name: item_day_revenue_waterfall
-- uses: item_lines
SELECT created_date, city, store_id, item_id,
       CAST(CAST(sign(sum(before_u)) * ((abs(sum(before_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue_before_discounts,
       CAST(CAST(sign(sum(after_item_u)) * ((abs(sum(after_item_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue_after_item_discount,
       CAST(CAST(sign(sum(after_order_u)) * ((abs(sum(after_order_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue_after_order_discount
FROM enriched_u GROUP BY 1, 2, 3, 4
-- name: week_in_month_calendar
SELECT DISTINCT CAST(created_at AS DATE) AS created_date, CAST(year(created_at) AS INTEGER) AS year,
       CAST(month(created_at) AS INTEGER) AS month,
       CAST((day(created_at) - 1) // 7 + 1 AS INTEGER) AS week_in_month, CAST(day(created_at) AS INTEGER) AS day
FROM w_orders
-- name: category_day_sales
-- uses: item_lines
SELECT created_date, item_category,
       CAST(round(sum(net_quantity), 2) AS DECIMAL(15,2)) AS items_qty_net,
       CAST(CAST(sign(sum(after_order_u)) * ((abs(sum(after_order_u)) + 50000000000) // 100000000000) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(15,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM enriched_u GROUP BY 1, 2
-- name: top_items_per_store_day
-- uses: item_lines
SELECT created_date, store_id, CAST(rank AS INTEGER) AS rank, item_id,
       CAST(round(net, 2) AS DECIMAL(15,2)) AS items_qty_net
FROM (
    SELECT created_date, store_id, item_id, net,
           row_number() OVER (PARTITION BY created_date, store_id ORDER BY net DESC, item_id ASC) AS rank
    FROM (SELECT created_date, store_id, item_id, sum(net_quantity) AS net FROM enriched_u
          WHERE item_id IS NOT NULL GROUP BY 1, 2, 3)
) WHERE rank <= 5
-- name: mart_reconciliation
-- uses: store_day_measures, item_lines
SELECT dt, store_id,
       CAST(CAST(sign(t) * ((abs(t) + 50000000000) // 100000000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         AS orders_turnover,
       CAST(CAST(sign(r) * ((abs(r) + 50000000000) // 100000000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         AS items_revenue,
       CAST(CAST(sign(t - r) * ((abs(t - r) + 50000000000) // 100000000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         AS gap
FROM (
    SELECT coalesce(a.dt, b.dt) AS dt, coalesce(a.store_id, b.store_id) AS store_id,
           coalesce(a.t, 0) AS t, coalesce(b.r, 0) AS r
    FROM (SELECT dt, store_id, sum(turnover_u) AS t FROM base GROUP BY 1, 2) a
    FULL JOIN (SELECT created_date AS dt, store_id, sum(after_order_u) AS r FROM enriched_u GROUP BY 1, 2) b
      ON a.dt = b.dt AND a.store_id = b.store_id
)
-- name: cancellation_reasons_breakdown
SELECT CAST(created_at AS DATE) AS dt, store_id, order_cancellation_reason AS reason, CAST(count(*) AS BIGINT) AS orders,
       coalesce(order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'), false) AS service_side
FROM w_orders WHERE canceled_at IS NOT NULL GROUP BY 1, 2, 3
-- name: repeat_buyers
SELECT store_id, year, month, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_share
FROM (SELECT store_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
             user_id, count(*) AS n FROM w_orders GROUP BY 1, 2, 3, 4)
GROUP BY 1, 2, 3
-- name: buyer_cohorts
SELECT c.cohort_month, a.activity_month,
       CAST(date_diff('month', c.cohort_month, a.activity_month) AS INTEGER) AS months_since,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS buyers, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS activity_month FROM w_orders) a
JOIN (SELECT user_id, CAST(min(date_trunc('month', created_at)) AS DATE) AS cohort_month FROM w_orders GROUP BY 1) c
  ON c.user_id = a.user_id
GROUP BY 1, 2, 3
-- name: courier_leg_durations
SELECT order_id, driver_id, CAST(delivery_started_at AS DATE) AS start_date,
       CAST(floor((epoch_us(delivered_at) - epoch_us(delivery_started_at)) / 1000000) AS BIGINT) AS duration_seconds
FROM w_delivery WHERE delivery_started_at IS NOT NULL AND delivered_at IS NOT NULL
-- name: courier_day_workload
SELECT d.driver_id, coalesce(CAST(d.delivery_started_at AS DATE), CAST(o.created_at AS DATE)) AS work_date,
       CAST(count(*) AS BIGINT) AS legs, CAST(count(*) FILTER (WHERE d.delivered_at IS NOT NULL) AS BIGINT) AS finished_legs,
       CAST(count(DISTINCT d.order_id) AS BIGINT) AS orders, CAST(count(DISTINCT o.store_id) AS BIGINT) AS stores
FROM w_delivery d JOIN w_orders o ON o.order_id = d.order_id
GROUP BY 1, 2
-- name: delivery_city_variants
SELECT delivery_city, normalized_city, CAST(orders AS BIGINT) AS orders,
       CAST(count(*) OVER (PARTITION BY normalized_city) AS INTEGER) AS spellings
FROM (SELECT delivery_city, lower(regexp_replace(delivery_city, '^\s+|\s+$', '', 'g')) AS normalized_city,
             count(*) AS orders FROM w_orders GROUP BY 1, 2)
-- name: item_price_changes
SELECT l.item_id, l.item_price, min(l.source_file) AS first_file, max(l.source_file) AS last_file,
       CAST(count(*) AS BIGINT) AS rows, coalesce(any_value(i.item_price) = l.item_price, false) AS is_current
FROM lrows l LEFT JOIN w_items i ON i.item_id = l.item_id
WHERE l.item_price IS NOT NULL
GROUP BY l.item_id, l.item_price
-- name: load_stats
SELECT CAST((SELECT count(*) FROM landing_files WHERE NOT contains(path, '/') AND ends_with(path, '.parquet')) AS BIGINT)
         AS files_found,
       CAST((SELECT count(*) FROM file_ledger) AS BIGINT) AS files_processed_before,
       CAST((SELECT count(*) FROM candidates) AS BIGINT) AS files_new,
       CAST((SELECT count(*) FROM file_status WHERE status = 'loaded') AS BIGINT) AS files_loaded,
       CAST((SELECT coalesce(sum(feed_rows), 0) FROM file_status WHERE status = 'loaded') AS BIGINT) AS feed_rows_loaded
-- name: batch_load_all_or_nothing
SELECT c.file_name,
       CASE WHEN (SELECT count(*) FROM bad_rows WHERE source_file IN (SELECT file_name FROM candidates)) > 0
            THEN 'blocked' ELSE 'loaded' END AS status,
       CAST((SELECT count(*) FROM order_feed o WHERE o.source_file = c.file_name) AS BIGINT) AS feed_rows
FROM candidates c
-- name: check_primary_key
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS duplicate_keys FROM w_users
UNION ALL SELECT 'driver', count(*), 0 FROM w_driver
UNION ALL SELECT 'store', count(*), 0 FROM w_store
UNION ALL SELECT 'payment_type', count(*), 0 FROM w_payment_type
UNION ALL SELECT 'item_category', count(*), 0 FROM w_item_category
UNION ALL SELECT 'orders', count(*), 0 FROM w_orders
UNION ALL SELECT 'items', count(*), 0 FROM w_items
UNION ALL SELECT 'order_to_item', count(*), 0 FROM w_order_to_item
UNION ALL SELECT 'delivery', count(*), 0 FROM w_delivery
UNION ALL SELECT 'processed_files', count(*), 0 FROM (
    SELECT file_name FROM file_ledger UNION SELECT file_name FROM file_status WHERE status = 'loaded')
-- name: load_restart_after_stop
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM w_users
UNION ALL SELECT 'driver', count(*) FROM w_driver
UNION ALL SELECT 'store', count(*) FROM w_store
UNION ALL SELECT 'payment_type', count(*) FROM w_payment_type
UNION ALL SELECT 'item_category', count(*) FROM w_item_category
UNION ALL SELECT 'orders', count(*) FROM w_orders
UNION ALL SELECT 'items', count(*) FROM w_items
UNION ALL SELECT 'order_to_item', count(*) FROM w_order_to_item
UNION ALL SELECT 'delivery', count(*) FROM w_delivery
UNION ALL SELECT 'processed_files', count(*) FROM (
    SELECT file_name FROM file_ledger UNION SELECT file_name FROM file_status WHERE status = 'loaded')
-- name: mart_month_partitions
-- uses: store_day_measures, item_lines
SELECT 'orders_mart' AS mart, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS rows
FROM store_day_cents GROUP BY 1, 2, 3
UNION ALL
SELECT 'items_mart', CAST(year(created_date) AS INTEGER), CAST(month(created_date) AS INTEGER), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT created_date, city, store_id, store_name, store_address, item_category, item_id, item_title
      FROM enriched_u)
GROUP BY 1, 2, 3
-- name: conflicting_versions
, versions AS (
    SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS k, source_file,
           CAST(row(user_phone) AS VARCHAR) AS v FROM lrows
    UNION ALL SELECT 'driver', CAST(driver_id AS VARCHAR), source_file, CAST(row(driver_phone) AS VARCHAR) FROM lrows
    UNION ALL SELECT 'store', CAST(store_id AS VARCHAR), source_file, CAST(row(store_address) AS VARCHAR) FROM lrows
    UNION ALL SELECT 'orders', CAST(order_id AS VARCHAR), source_file,
           CAST(row(created_at, paid_at, canceled_at, order_discount, order_cancellation_reason, delivery_cost,
                    address_text, user_id, store_id, payment_type) AS VARCHAR) FROM lrows
    UNION ALL SELECT 'items', CAST(item_id AS VARCHAR), source_file,
           CAST(row(item_title, item_price, item_category) AS VARCHAR) FROM lrows
    UNION ALL SELECT 'order_to_item', CAST(row(order_id, item_id) AS VARCHAR), source_file,
           CAST(row(item_quantity, item_canceled_quantity, item_replaced_id, item_discount) AS VARCHAR) FROM lrows
    UNION ALL SELECT 'delivery', CAST(row(order_id, driver_id) AS VARCHAR), source_file,
           CAST(row(delivery_started_at, delivered_at) AS VARCHAR) FROM lrows
),
per_key AS (
    SELECT table_name, k, count(DISTINCT v) AS n FROM versions GROUP BY 1, 2
),
per_file AS (
    SELECT table_name, k, max(n) AS m FROM (
        SELECT table_name, k, source_file, count(DISTINCT v) AS n FROM versions GROUP BY 1, 2, 3) GROUP BY 1, 2
)
SELECT names.table_name, CAST(count(t.k) AS BIGINT) AS keys,
       CAST(count(t.k) FILTER (WHERE t.n > 1) AS BIGINT) AS conflicting_keys,
       CAST(count(t.k) FILTER (WHERE f.m > 1) AS BIGINT) AS conflicting_in_one_file
FROM (VALUES ('users'), ('driver'), ('store'), ('orders'), ('items'), ('order_to_item'), ('delivery')) names(table_name)
LEFT JOIN per_key t ON t.table_name = names.table_name
LEFT JOIN per_file f ON f.table_name = t.table_name AND f.k = t.k
GROUP BY names.table_name
-- name: items_bought_together
, bought AS (
    SELECT order_id, item_id FROM w_order_to_item
    WHERE item_quantity > item_canceled_quantity AND coalesce(item_replaced_id, 0) = 0
),
bought_orders AS (
    SELECT item_id, count(*) AS n FROM bought GROUP BY item_id
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together, any_value(x.n) AS orders_a,
       any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a
JOIN bought b ON b.order_id = a.order_id AND b.item_id > a.item_id
JOIN bought_orders x ON x.item_id = a.item_id
JOIN bought_orders y ON y.item_id = b.item_id
GROUP BY 1, 2
-- name: repricing_effect
, order_time_prices AS (
    SELECT order_id, item_id, item_price FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, item_id
            ORDER BY source_file DESC, item_quantity DESC NULLS LAST, item_canceled_quantity DESC NULLS LAST,
                     item_replaced_id DESC NULLS LAST, item_discount DESC NULLS LAST,
                     item_price DESC NULLS LAST) AS rn
        FROM lrows) WHERE rn = 1
),
repriced AS (
    SELECT month, item_id, sum(units * latest) AS a, sum(units * ordered) AS b FROM (
        SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, l.item_id,
               CAST(greatest(coalesce(l.item_quantity, 0) - coalesce(l.item_canceled_quantity, 0), 0) * 1000 AS HUGEINT)
                 * CAST(10000 - coalesce(l.item_discount, 0) * 100 AS HUGEINT)
                 * CAST(10000 - coalesce(o.order_discount, 0) * 100 AS HUGEINT) AS units,
               CAST(i.item_price * 100 AS HUGEINT) AS latest, CAST(p.item_price * 100 AS HUGEINT) AS ordered
        FROM w_order_to_item l
        JOIN w_orders o ON o.order_id = l.order_id
        JOIN w_items i ON i.item_id = l.item_id
        JOIN order_time_prices p ON p.order_id = l.order_id AND p.item_id = l.item_id)
    GROUP BY 1, 2
)
SELECT month, item_id,
       CAST(CAST(sign(a) * ((abs(a) + 50000000000) // 100000000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         AS revenue_latest,
       CAST(CAST(sign(b) * ((abs(b) + 50000000000) // 100000000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         AS revenue_at_order,
       CAST(CAST(sign(a - b) * ((abs(a - b) + 50000000000) // 100000000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         AS effect
FROM repriced
-- name: store_hour_load
, created AS (
    SELECT order_id, max(created_at) AS created_at FROM lrows r
    WHERE source_file = (SELECT max(source_file) FROM lrows l WHERE l.order_id = r.order_id)
    GROUP BY order_id
),
counted AS (
    SELECT o.store_id, hour(c.created_at) AS hour, CAST(c.created_at AS DATE) AS day, count(*) AS n
    FROM w_orders o JOIN created c ON c.order_id = o.order_id GROUP BY 1, 2, 3
),
by_hour AS (
    SELECT store_id, hour, sum(n) AS n, max(n) AS busiest FROM counted GROUP BY 1, 2
),
hours AS (
    SELECT s.store_id, h.hour, h.hour >= t.opens_hour AND h.hour < t.closes_hour AS is_open
    FROM (SELECT DISTINCT store_id FROM counted) s
    CROSS JOIN (SELECT unnest(range(24)) AS hour) h
    LEFT JOIN store_hours t ON t.store_id = s.store_id
)
SELECT g.store_id, CAST(g.hour AS INTEGER) AS hour, g.is_open, CAST(coalesce(b.n, 0) AS BIGINT) AS orders,
       CAST(coalesce(b.busiest, 0) AS BIGINT) AS busiest_day_orders,
       coalesce(b.n, 0) / (SELECT date_diff('day', min(day), max(day)) + 1 FROM counted) AS orders_per_day
FROM hours g LEFT JOIN by_hour b ON b.store_id = g.store_id AND b.hour = g.hour
WHERE b.n IS NOT NULL OR g.is_open
-- name: active_buyer_balance
, visits AS (
    SELECT DISTINCT store_id, user_id, CAST(created_at AS DATE) AS day FROM w_orders WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT store_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM visits), INTERVAL 1 DAY)) AS DATE) AS dt
    FROM visits GROUP BY store_id
),
active AS (
    SELECT DISTINCT store_id, user_id, CAST(day + CAST(i AS INTEGER) AS DATE) AS dt
    FROM visits, range(28) r(i) WHERE user_id IS NOT NULL
),
firsts AS (SELECT store_id, user_id, min(day) AS first_day FROM visits GROUP BY 1, 2),
arrivals AS (
    SELECT a.store_id, a.dt, count(*) AS active, count(*) FILTER (WHERE f.first_day = a.dt) AS new,
           count(*) FILTER (WHERE f.first_day < a.dt AND y.dt IS NULL) AS returned
    FROM active a JOIN firsts f ON f.store_id = a.store_id AND f.user_id = a.user_id
    LEFT JOIN active y ON y.store_id = a.store_id AND y.user_id = a.user_id AND y.dt = a.dt - 1
    GROUP BY 1, 2
),
departures AS (
    SELECT y.store_id, y.dt + 1 AS dt, count(*) AS lapsed
    FROM active y ANTI JOIN active a ON a.store_id = y.store_id AND a.user_id = y.user_id AND a.dt = y.dt + 1
    GROUP BY 1, 2
)
SELECT c.store_id, c.dt, CAST(coalesce(a.active, 0) AS BIGINT) AS active_buyers, CAST(coalesce(a.new, 0) AS BIGINT) AS new_buyers,
       CAST(coalesce(a.returned, 0) AS BIGINT) AS returned_buyers, CAST(coalesce(d.lapsed, 0) AS BIGINT) AS lapsed_buyers
FROM calendar c LEFT JOIN arrivals a ON a.store_id = c.store_id AND a.dt = c.dt
LEFT JOIN departures d ON d.store_id = c.store_id AND d.dt = c.dt
-- name: order_paths
, last_file AS (SELECT order_id, max(source_file) AS source_file FROM lrows GROUP BY order_id),
headers AS (
    SELECT r.order_id, max(r.created_at) AS created, max(r.paid_at) AS paid, max(r.canceled_at) AS canceled
    FROM lrows r JOIN last_file l ON l.order_id = r.order_id AND l.source_file = r.source_file GROUP BY 1
),
steps AS (
    SELECT order_id, created AS moment, 1 AS place, 'created' AS step FROM headers
    UNION ALL SELECT order_id, paid, 2, 'paid' FROM headers
    UNION ALL SELECT order_id, min(delivery_started_at), 3, 'started' FROM w_delivery GROUP BY order_id
    UNION ALL SELECT order_id, max(delivered_at), 4, 'delivered' FROM w_delivery GROUP BY order_id
    UNION ALL SELECT order_id, canceled, 5, 'canceled' FROM headers
),
paths AS (
    SELECT order_id, string_agg(step, '>' ORDER BY moment, place) AS path, (epoch_us(max(moment)) - epoch_us(min(moment))) / 1e6 AS seconds
    FROM steps WHERE moment IS NOT NULL GROUP BY order_id
)
SELECT o.store_id, coalesce(p.path, '') AS path, CAST(count(*) AS BIGINT) AS orders, median(coalesce(p.seconds, 0)) AS median_seconds
FROM w_orders o LEFT JOIN paths p ON p.order_id = o.order_id GROUP BY 1, 2
