-- Feed-level checks over the raw order_feed, one statement per report,
-- separated by lines of the form '-- name: <report>'.
-- name: discover_new_files
SELECT path AS file_name, size_bytes, CAST(modified_at AS TIMESTAMP) AS modified_at
FROM landing_files
WHERE NOT contains(path, '/') AND ends_with(path, '.parquet')
  AND path NOT IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)
-- name: nan_amounts
SELECT c AS column_name, (count(*) FILTER (WHERE isnan(v)))::BIGINT AS nan_rows,
       (count(*) FILTER (WHERE v IS NULL))::BIGINT AS null_rows
FROM (
    SELECT 'order_discount' AS c, order_discount AS v FROM order_feed UNION ALL
    SELECT 'delivery_cost', delivery_cost FROM order_feed UNION ALL
    SELECT 'item_price', item_price FROM order_feed UNION ALL
    SELECT 'item_quantity', item_quantity FROM order_feed UNION ALL
    SELECT 'item_canceled_quantity', item_canceled_quantity FROM order_feed UNION ALL
    SELECT 'item_discount', item_discount FROM order_feed
) GROUP BY c
-- name: duplicate_feed_rows
SELECT source_file, sum(n)::BIGINT AS feed_rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM (SELECT *, count(*) AS n FROM order_feed GROUP BY ALL) GROUP BY source_file
-- name: unparsed_delivery_times
SELECT column_name, raw_value, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files
FROM (
    SELECT 'delivery_started_at' AS column_name, delivery_started_at AS raw_value, source_file FROM order_feed
    UNION ALL
    SELECT 'delivered_at', delivered_at, source_file FROM order_feed
)
WHERE raw_value IS NOT NULL AND raw_value <> ''
  AND (NOT regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       OR TRY_CAST(replace(raw_value, 'T', ' ') AS TIMESTAMP) IS NULL)
GROUP BY column_name, raw_value
-- name: cancelled_exceeds_ordered
SELECT DISTINCT source_file, CAST(order_id AS INTEGER) AS order_id, CAST(item_id AS INTEGER) AS item_id,
       CAST(item_quantity AS DECIMAL(9,3)) AS item_quantity,
       CAST(item_canceled_quantity AS DECIMAL(9,3)) AS item_canceled_quantity,
       CAST(CAST(item_canceled_quantity AS DECIMAL(9,3)) - CAST(item_quantity AS DECIMAL(9,3)) AS DECIMAL(10,3)) AS excess
FROM order_feed
WHERE item_quantity IS NOT NULL AND item_canceled_quantity IS NOT NULL
  AND NOT isnan(item_quantity) AND NOT isnan(item_canceled_quantity)
  AND CAST(item_canceled_quantity AS DECIMAL(9,3)) > CAST(item_quantity AS DECIMAL(9,3))
-- name: late_arriving_rows
SELECT CAST(created_at AS DATE) AS created_date, count(*)::BIGINT AS feed_rows,
       count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(created_at) > 86400000000)::BIGINT AS late_rows,
       CAST(floor(max(epoch_us(arrival) - epoch_us(created_at)) / 3600000000) AS INTEGER) AS max_lateness_hours
FROM (
    SELECT created_at,
           TRY_STRPTIME(regexp_extract(source_file, '^orders_(\d{8})_(\d{2})_', 1)
                        || regexp_extract(source_file, '^orders_(\d{8})_(\d{2})_', 2), '%Y%m%d%H') AS arrival
    FROM order_feed WHERE regexp_matches(source_file, '^orders_(\d{8})_(\d{2})_')
)
WHERE created_at IS NOT NULL AND arrival IS NOT NULL
GROUP BY 1
-- name: resent_orders
WITH f AS (
    SELECT order_id, count(DISTINCT source_file) AS files, min(source_file) AS first_file, max(source_file) AS last_file
    FROM order_feed GROUP BY order_id HAVING count(DISTINCT source_file) >= 2
),
h AS (
    SELECT order_id, count(*) AS header_versions FROM (
        SELECT DISTINCT order_id, created_at, paid_at, canceled_at, order_discount, order_cancellation_reason,
               delivery_cost, address_text, user_id, store_id, payment_type FROM order_feed)
    GROUP BY order_id
)
SELECT f.order_id, f.files::BIGINT AS files, f.first_file, f.last_file, h.header_versions::BIGINT AS header_versions
FROM f JOIN h USING (order_id)
-- name: validate_feed
WITH known AS (
    SELECT item_id, min(k) AS known_from FROM (
        SELECT item_id, source_file AS k FROM order_feed
        WHERE item_id IS NOT NULL
          AND source_file IN (SELECT path FROM landing_files
                              WHERE NOT contains(path, '/') AND ends_with(path, '.parquet')
                                AND path NOT IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL))
        UNION ALL SELECT item_id, '' FROM item_catalog) GROUP BY item_id
),
rules AS (
    SELECT f.source_file, f.order_id, f.item_id, f.driver_id, r.rule
    FROM order_feed f,
         LATERAL (SELECT unnest([
            CASE WHEN f.user_id IS NULL THEN 'not_null:user_id' END,
            CASE WHEN f.user_phone IS NULL THEN 'not_null:user_phone' END,
            CASE WHEN f.driver_id IS NULL THEN 'not_null:driver_id' END,
            CASE WHEN f.driver_phone IS NULL THEN 'not_null:driver_phone' END,
            CASE WHEN f.store_id IS NULL THEN 'not_null:store_id' END,
            CASE WHEN f.store_address IS NULL THEN 'not_null:store_address' END,
            CASE WHEN f.payment_type IS NULL THEN 'not_null:payment_type' END,
            CASE WHEN f.order_id IS NULL THEN 'not_null:order_id' END,
            CASE WHEN f.created_at IS NULL THEN 'not_null:created_at' END,
            CASE WHEN f.order_discount IS NULL OR isnan(f.order_discount) THEN 'not_null:order_discount' END,
            CASE WHEN f.delivery_cost IS NULL OR isnan(f.delivery_cost) THEN 'not_null:delivery_cost' END,
            CASE WHEN f.address_text IS NULL THEN 'not_null:address_text' END,
            CASE WHEN f.item_id IS NULL THEN 'not_null:item_id' END,
            CASE WHEN f.item_title IS NULL THEN 'not_null:item_title' END,
            CASE WHEN f.item_category IS NULL THEN 'not_null:item_category' END,
            CASE WHEN f.item_price IS NULL OR isnan(f.item_price) THEN 'not_null:item_price' END,
            CASE WHEN f.item_quantity IS NULL OR isnan(f.item_quantity) THEN 'not_null:item_quantity' END,
            CASE WHEN f.item_canceled_quantity IS NULL OR isnan(f.item_canceled_quantity)
                 THEN 'not_null:item_canceled_quantity' END,
            CASE WHEN f.item_discount IS NULL OR isnan(f.item_discount) THEN 'not_null:item_discount' END,
            CASE WHEN NOT contains(f.store_address, ', ') THEN 'store_city_missing' END,
            CASE WHEN greatest(abs(f.user_id), abs(f.driver_id), abs(f.store_id), abs(f.order_id), abs(f.item_id),
                               abs(f.item_replaced_id)) > 2147483647 THEN 'id_out_of_range' END
         ]) AS rule) r
    WHERE r.rule IS NOT NULL
    UNION ALL
    SELECT f.source_file, f.order_id, f.item_id, f.driver_id, 'replacement_unknown'
    FROM order_feed f LEFT JOIN known k ON k.item_id = f.item_replaced_id
    WHERE f.item_replaced_id IS NOT NULL
      AND (f.item_replaced_id = 0
           OR (k.known_from IS NULL OR k.known_from > f.source_file)
              AND NOT EXISTS (SELECT 1 FROM order_feed o
                              WHERE o.source_file = f.source_file AND o.item_id = f.item_replaced_id))
)
SELECT DISTINCT source_file, order_id, item_id, driver_id, rule FROM rules
-- name: check_not_null
SELECT t AS table_name, c AS column_name, (count(*) FILTER (WHERE v))::BIGINT AS null_rows FROM (
    SELECT unnest([
        {'t': 'users', 'c': 'user_id', 'v': user_id IS NULL OR abs(user_id) > 2147483647},
        {'t': 'users', 'c': 'user_phone', 'v': user_phone IS NULL},
        {'t': 'driver', 'c': 'driver_id', 'v': driver_id IS NULL OR abs(driver_id) > 2147483647},
        {'t': 'driver', 'c': 'driver_phone', 'v': driver_phone IS NULL},
        {'t': 'store', 'c': 'store_id', 'v': store_id IS NULL OR abs(store_id) > 2147483647},
        {'t': 'store', 'c': 'store_address', 'v': store_address IS NULL},
        {'t': 'store', 'c': 'store_name', 'v': store_address IS NULL},
        {'t': 'store', 'c': 'store_city', 'v': store_address IS NULL OR NOT contains(store_address, ', ')},
        {'t': 'payment_type', 'c': 'payment_type', 'v': payment_type IS NULL},
        {'t': 'item_category', 'c': 'item_category', 'v': item_category IS NULL},
        {'t': 'orders', 'c': 'order_id', 'v': order_id IS NULL OR abs(order_id) > 2147483647},
        {'t': 'orders', 'c': 'created_at', 'v': created_at IS NULL},
        {'t': 'orders', 'c': 'order_discount', 'v': order_discount IS NULL OR isnan(order_discount)},
        {'t': 'orders', 'c': 'delivery_city', 'v': address_text IS NULL},
        {'t': 'orders', 'c': 'address_text', 'v': address_text IS NULL},
        {'t': 'orders', 'c': 'delivery_cost', 'v': delivery_cost IS NULL OR isnan(delivery_cost)},
        {'t': 'orders', 'c': 'user_id', 'v': user_id IS NULL OR abs(user_id) > 2147483647},
        {'t': 'orders', 'c': 'store_id', 'v': store_id IS NULL OR abs(store_id) > 2147483647},
        {'t': 'orders', 'c': 'payment_type', 'v': payment_type IS NULL},
        {'t': 'items', 'c': 'item_id', 'v': item_id IS NULL OR abs(item_id) > 2147483647},
        {'t': 'items', 'c': 'item_title', 'v': item_title IS NULL},
        {'t': 'items', 'c': 'item_price', 'v': item_price IS NULL OR isnan(item_price)},
        {'t': 'items', 'c': 'item_category', 'v': item_category IS NULL},
        {'t': 'order_to_item', 'c': 'order_id', 'v': order_id IS NULL OR abs(order_id) > 2147483647},
        {'t': 'order_to_item', 'c': 'item_id', 'v': item_id IS NULL OR abs(item_id) > 2147483647},
        {'t': 'order_to_item', 'c': 'item_quantity', 'v': item_quantity IS NULL OR isnan(item_quantity)},
        {'t': 'order_to_item', 'c': 'item_canceled_quantity',
         'v': item_canceled_quantity IS NULL OR isnan(item_canceled_quantity)},
        {'t': 'order_to_item', 'c': 'item_discount', 'v': item_discount IS NULL OR isnan(item_discount)},
        {'t': 'delivery', 'c': 'order_id', 'v': order_id IS NULL OR abs(order_id) > 2147483647},
        {'t': 'delivery', 'c': 'driver_id', 'v': driver_id IS NULL OR abs(driver_id) > 2147483647}
    ], recursive := true)
    FROM order_feed
) GROUP BY t, c
-- name: check_foreign_key
WITH f AS (
    SELECT TRY_CAST(user_id AS INTEGER) AS user_id, TRY_CAST(store_id AS INTEGER) AS store_id,
           TRY_CAST(driver_id AS INTEGER) AS driver_id, TRY_CAST(order_id AS INTEGER) AS order_id,
           TRY_CAST(item_id AS INTEGER) AS item_id, TRY_CAST(item_replaced_id AS INTEGER) AS item_replaced_id,
           payment_type, item_category
    FROM order_feed
),
item_keys AS (
    SELECT item_id FROM f WHERE item_id IS NOT NULL
    UNION SELECT CAST(item_id AS INTEGER) FROM item_catalog
),
orphans AS (
    SELECT 'orders.user_id' AS reference, count(*) AS n FROM f
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM f WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'orders.store_id', count(*) FROM f
    WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM f WHERE store_id IS NOT NULL)
    UNION ALL SELECT 'orders.payment_type_id', count(*) FROM f
    WHERE payment_type IS NOT NULL AND payment_type NOT IN (
        SELECT payment_type FROM f WHERE payment_type IS NOT NULL UNION SELECT payment_type FROM payment_type_dim)
    UNION ALL SELECT 'items.item_category_id', count(*) FROM f
    WHERE item_category IS NOT NULL AND item_category NOT IN (
        SELECT item_category FROM f WHERE item_category IS NOT NULL UNION SELECT item_category FROM item_category_dim)
    UNION ALL SELECT 'order_to_item.order_id', count(*) FROM f
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM f WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'order_to_item.item_id', count(*) FROM f
    WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_keys)
    UNION ALL SELECT 'order_to_item.item_replaced_id', count(*) FROM f
    WHERE item_replaced_id IS NOT NULL AND (item_replaced_id = 0 OR item_replaced_id NOT IN (SELECT item_id FROM item_keys))
    UNION ALL SELECT 'delivery.driver_id', count(*) FROM f
    WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM f WHERE driver_id IS NOT NULL)
    UNION ALL SELECT 'delivery.order_id', count(*) FROM f
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM f WHERE order_id IS NOT NULL)
)
SELECT reference, CAST(n AS BIGINT) AS orphan_rows FROM orphans
-- name: read_typed_feed
SELECT TRY_CAST(user_id AS INTEGER) AS user_id, user_phone, TRY_CAST(driver_id AS INTEGER) AS driver_id, driver_phone,
       TRY_CAST(store_id AS INTEGER) AS store_id, store_address, payment_type, TRY_CAST(order_id AS INTEGER) AS order_id,
       CAST(created_at AS TIMESTAMP) AS created_at, CAST(paid_at AS TIMESTAMP) AS paid_at,
       CAST(canceled_at AS TIMESTAMP) AS canceled_at,
       CASE WHEN isnan(order_discount) THEN NULL ELSE TRY_CAST(order_discount AS DECIMAL(5,2)) END AS order_discount,
       order_cancellation_reason,
       CASE WHEN isnan(delivery_cost) THEN NULL ELSE TRY_CAST(delivery_cost AS DECIMAL(10,2)) END AS delivery_cost,
       address_text, TRY_CAST(item_id AS INTEGER) AS item_id, item_title, item_category,
       CASE WHEN isnan(item_price) THEN NULL ELSE TRY_CAST(item_price AS DECIMAL(10,2)) END AS item_price,
       CASE WHEN isnan(item_quantity) THEN NULL ELSE TRY_CAST(item_quantity AS DECIMAL(9,3)) END AS item_quantity,
       CASE WHEN isnan(item_canceled_quantity) THEN NULL
            ELSE TRY_CAST(item_canceled_quantity AS DECIMAL(9,3)) END AS item_canceled_quantity,
       TRY_CAST(item_replaced_id AS INTEGER) AS item_replaced_id,
       CASE WHEN isnan(item_discount) THEN NULL ELSE TRY_CAST(item_discount AS DECIMAL(5,2)) END AS item_discount,
       CASE WHEN regexp_full_match(delivery_started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace(delivery_started_at, 'T', ' ') AS TIMESTAMP) END AS delivery_started_at,
       CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace(delivered_at, 'T', ' ') AS TIMESTAMP) END AS delivered_at,
       source_file
FROM order_feed
