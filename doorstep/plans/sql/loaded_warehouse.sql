-- The warehouse after one load run, in DuckDB SQL over the six input tables
-- (order_feed, landing_files, file_ledger, payment_type_dim,
-- item_category_dim, item_catalog).  Used as an independent statement of
-- the load rules; every report query appends its own SELECT to these CTEs.
WITH
candidates AS (
    SELECT path AS file_name
    FROM landing_files
    WHERE NOT contains(path, '/')
      AND ends_with(path, '.parquet')
      AND path NOT IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)
),
known_items AS (
    SELECT item_id, min(known_from) AS known_from
    FROM (
        SELECT item_id, source_file AS known_from FROM order_feed
        WHERE item_id IS NOT NULL AND source_file IN (SELECT file_name FROM candidates)
        UNION ALL
        SELECT item_id, '' AS known_from FROM item_catalog
    )
    GROUP BY item_id
),
bad_rows AS (
    SELECT f.source_file
    FROM order_feed f
    LEFT JOIN known_items k ON k.item_id = f.item_replaced_id
    WHERE f.user_id IS NULL OR f.user_phone IS NULL OR f.driver_id IS NULL OR f.driver_phone IS NULL
       OR f.store_id IS NULL OR f.store_address IS NULL OR f.payment_type IS NULL OR f.order_id IS NULL
       OR f.created_at IS NULL OR f.address_text IS NULL OR f.item_id IS NULL OR f.item_title IS NULL
       OR f.item_category IS NULL
       OR f.order_discount IS NULL OR isnan(f.order_discount)
       OR f.delivery_cost IS NULL OR isnan(f.delivery_cost)
       OR f.item_price IS NULL OR isnan(f.item_price)
       OR f.item_quantity IS NULL OR isnan(f.item_quantity)
       OR f.item_canceled_quantity IS NULL OR isnan(f.item_canceled_quantity)
       OR f.item_discount IS NULL OR isnan(f.item_discount)
       OR NOT contains(f.store_address, ', ')
       OR (f.item_replaced_id IS NOT NULL
           AND (f.item_replaced_id = 0 OR k.known_from IS NULL OR k.known_from > f.source_file))
       OR greatest(abs(f.user_id), abs(f.driver_id), abs(f.store_id), abs(f.order_id), abs(f.item_id),
                   abs(coalesce(f.item_replaced_id, 0))) > 2147483647
),
first_failure AS (
    SELECT min(file_name) AS f FROM candidates WHERE file_name IN (SELECT source_file FROM bad_rows)
),
file_status AS (
    SELECT c.file_name,
           CASE WHEN ff.f IS NULL OR c.file_name < ff.f THEN 'loaded'
                WHEN c.file_name = ff.f THEN 'failed'
                ELSE 'skipped' END AS status,
           (SELECT count(*) FROM order_feed o WHERE o.source_file = c.file_name) AS feed_rows
    FROM candidates c, first_failure ff
),
lrows AS (
    SELECT
        CAST(user_id AS INTEGER) AS user_id, user_phone,
        CAST(driver_id AS INTEGER) AS driver_id, driver_phone,
        CAST(store_id AS INTEGER) AS store_id, store_address, payment_type,
        CAST(order_id AS INTEGER) AS order_id,
        created_at, paid_at, canceled_at,
        TRY_CAST(order_discount AS DECIMAL(5,2)) AS order_discount,
        order_cancellation_reason,
        TRY_CAST(delivery_cost AS DECIMAL(10,2)) AS delivery_cost,
        address_text,
        CAST(item_id AS INTEGER) AS item_id, item_title, item_category,
        TRY_CAST(item_price AS DECIMAL(10,2)) AS item_price,
        TRY_CAST(item_quantity AS DECIMAL(9,3)) AS item_quantity,
        TRY_CAST(item_canceled_quantity AS DECIMAL(9,3)) AS item_canceled_quantity,
        CAST(item_replaced_id AS INTEGER) AS item_replaced_id,
        TRY_CAST(item_discount AS DECIMAL(5,2)) AS item_discount,
        CASE WHEN regexp_full_match(delivery_started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(delivery_started_at, 'T', ' ') AS TIMESTAMP) END AS delivery_started_at,
        CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN TRY_CAST(replace(delivered_at, 'T', ' ') AS TIMESTAMP) END AS delivered_at,
        source_file
    FROM order_feed
    WHERE source_file IN (SELECT file_name FROM file_status WHERE status = 'loaded')
),
w_users AS (
    SELECT user_id, user_phone FROM (
        SELECT user_id, user_phone,
               row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, user_phone DESC NULLS LAST) AS rn
        FROM lrows) WHERE rn = 1
),
w_driver AS (
    SELECT driver_id, driver_phone FROM (
        SELECT driver_id, driver_phone,
               row_number() OVER (PARTITION BY driver_id ORDER BY source_file DESC, driver_phone DESC NULLS LAST) AS rn
        FROM lrows) WHERE rn = 1
),
w_store AS (
    SELECT store_id, store_address,
           split_part(store_address, ', ', 1) AS store_name,
           CASE WHEN contains(store_address, ', ') THEN split_part(store_address, ', ', 2) END AS store_city
    FROM (
        SELECT store_id, store_address,
               row_number() OVER (PARTITION BY store_id ORDER BY source_file DESC, store_address DESC NULLS LAST) AS rn
        FROM lrows) WHERE rn = 1
),
new_payment_types AS (
    SELECT payment_type, min(source_file) AS first_file FROM lrows
    WHERE payment_type NOT IN (SELECT payment_type FROM payment_type_dim)
    GROUP BY payment_type
),
w_payment_type AS (
    SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type FROM payment_type_dim
    UNION ALL
    SELECT CAST((SELECT coalesce(max(payment_type_id), 0) FROM payment_type_dim)
                + row_number() OVER (ORDER BY first_file, payment_type) AS INTEGER), payment_type
    FROM new_payment_types
),
new_categories AS (
    SELECT item_category, min(source_file) AS first_file FROM lrows
    WHERE item_category NOT IN (SELECT item_category FROM item_category_dim)
    GROUP BY item_category
),
w_item_category AS (
    SELECT CAST(item_category_id AS INTEGER) AS item_category_id, item_category FROM item_category_dim
    UNION ALL
    SELECT CAST((SELECT coalesce(max(item_category_id), 0) FROM item_category_dim)
                + row_number() OVER (ORDER BY first_file, item_category) AS INTEGER), item_category
    FROM new_categories
),
order_versions AS (
    SELECT order_id,
           CAST(date_trunc('day', created_at) AS TIMESTAMP) AS created_at,
           CAST(date_trunc('day', paid_at) AS TIMESTAMP) AS paid_at,
           CAST(date_trunc('day', canceled_at) AS TIMESTAMP) AS canceled_at,
           order_discount, order_cancellation_reason,
           split_part(address_text, ', ', 1) AS delivery_city,
           address_text, delivery_cost, user_id, store_id, payment_type,
           canceled_at AS canceled_at_full, source_file
    FROM lrows
),
w_orders_full AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY source_file DESC, created_at DESC NULLS LAST, paid_at DESC NULLS LAST,
                     canceled_at DESC NULLS LAST, order_discount DESC NULLS LAST,
                     order_cancellation_reason DESC NULLS LAST, delivery_city DESC NULLS LAST,
                     address_text DESC NULLS LAST, delivery_cost DESC NULLS LAST, user_id DESC NULLS LAST,
                     store_id DESC NULLS LAST, payment_type DESC NULLS LAST,
                     canceled_at_full DESC NULLS LAST) AS rn
        FROM order_versions) WHERE rn = 1
),
w_orders AS (
    SELECT o.order_id, o.created_at, o.paid_at, o.canceled_at, o.order_discount, o.order_cancellation_reason,
           o.delivery_city, o.address_text, o.delivery_cost, o.user_id, o.store_id, p.payment_type_id,
           o.canceled_at_full
    FROM w_orders_full o LEFT JOIN w_payment_type p ON p.payment_type = o.payment_type
),
loaded_items AS (
    SELECT item_id, item_title, item_price, item_category FROM (
        SELECT item_id, item_title, item_price, item_category,
               row_number() OVER (PARTITION BY item_id
                                  ORDER BY source_file DESC, item_title DESC NULLS LAST,
                                           item_price DESC NULLS LAST, item_category DESC NULLS LAST) AS rn
        FROM lrows) WHERE rn = 1
),
w_items AS (
    SELECT l.item_id, l.item_title, l.item_price, c.item_category_id
    FROM loaded_items l LEFT JOIN w_item_category c ON c.item_category = l.item_category
    UNION ALL
    SELECT CAST(item_id AS INTEGER), item_title, CAST(item_price AS DECIMAL(10,2)), CAST(item_category_id AS INTEGER)
    FROM item_catalog WHERE item_id NOT IN (SELECT item_id FROM loaded_items)
),
w_order_to_item AS (
    SELECT order_id, item_id, item_quantity, item_canceled_quantity, item_replaced_id, item_discount FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, item_id
            ORDER BY source_file DESC, item_quantity DESC NULLS LAST, item_canceled_quantity DESC NULLS LAST,
                     item_replaced_id DESC NULLS LAST, item_discount DESC NULLS LAST) AS rn
        FROM lrows) WHERE rn = 1
),
w_delivery AS (
    SELECT order_id, driver_id, delivery_started_at, delivered_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, driver_id
            ORDER BY source_file DESC, delivery_started_at DESC NULLS LAST, delivered_at DESC NULLS LAST) AS rn
        FROM lrows) WHERE rn = 1
)
