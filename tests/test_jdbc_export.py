"""The key-based merge statement the database export runs."""

from doorstep.sources.jdbc_export import merge_statement


def test_merge_updates_non_keys_and_inserts_new_keys():
    sql = merge_statement("order_to_item", "order_to_item_staging", ["order_id", "item_id", "item_quantity"], ["order_id", "item_id"])
    assert sql == (
        "MERGE INTO order_to_item t USING order_to_item_staging s ON (t.order_id = s.order_id AND t.item_id = s.item_id)"
        " WHEN MATCHED THEN UPDATE SET item_quantity = s.item_quantity"
        " WHEN NOT MATCHED THEN INSERT (order_id, item_id, item_quantity) VALUES (s.order_id, s.item_id, s.item_quantity)"
    )


def test_merge_of_a_key_only_table_only_inserts():
    sql = merge_statement("processed_files", "processed_files_staging", ["file_name"], ["file_name"])
    assert "WHEN MATCHED" not in sql and "WHEN NOT MATCHED THEN INSERT (file_name)" in sql
