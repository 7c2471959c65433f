FROM warehouse_reload
