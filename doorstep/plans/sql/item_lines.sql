-- One row per order line with what the item reports need (appended to
-- loaded_warehouse.sql).  Amounts are whole numbers of 1e-13: thousandths of a
-- quantity, times cents, times two discount factors in ten-thousandths.
, line_steps AS (
    SELECT order_id, item_id,
           coalesce(item_quantity, 0) AS ordered,
           coalesce(item_canceled_quantity, 0) AS canceled,
           CAST(10000 - 100 * coalesce(item_discount, 0) AS HUGEINT) AS line_factor,
           EXISTS (
               FROM w_order_to_item AS other
               WHERE other.order_id = line.order_id
                 AND other.item_replaced_id = line.item_id
                 AND other.item_id <> line.item_id
           ) AS replaces_another
    FROM w_order_to_item AS line
),
enriched_u AS (
    SELECT order_id, CAST(created_at AS DATE) AS created_date, ifnull(delivery_city, '') AS city,
           store_id, store_name, store_address, item_category, w_items.item_id, item_title,
           if(replaces_another, 0, ordered) AS gross_quantity,
           canceled AS canceled_quantity,
           if(ordered > canceled, ordered - canceled, 0) AS net_quantity,
           canceled > 0 AS has_cancellation,
           CAST(1000 * net_quantity AS HUGEINT) * CAST(100 * ifnull(item_price, 0) AS HUGEINT) AS full_value,
           full_value * 100000000 AS before_u,
           full_value * line_factor * 10000 AS after_item_u,
           full_value * line_factor * CAST(10000 - 100 * ifnull(order_discount, 0) AS HUGEINT) AS after_order_u
    FROM line_steps
    JOIN w_orders USING (order_id)
    LEFT JOIN w_store USING (store_id)
    LEFT JOIN w_items USING (item_id)
    LEFT JOIN w_item_category USING (item_category_id)
)
