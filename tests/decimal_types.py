"""Expected precision and scale of each job's decimal columns, in column order. Downstream consumers depend on them."""

DECIMAL_TYPES = {
    "append_with_defaults": [(4, 3), (19, 4)],
    "billed_to_curated_bridge": [
        (38, 4),
        (38, 4),
        (38, 4),
        (38, 6),
        (38, 6),
        (38, 4),
        (38, 7),
        (38, 7),
    ],
    "cluster_lines_by_product": [(38, 6)],
    "cluster_orders_by_customer": [(38, 4)],
    "curated_sql_ledger": [(38, 4), (38, 7), (38, 4)],
    "daily_exception_trend": [(38, 6)],
    "delete_rejected_orders": [(38, 6)],
    "double_submitted_orders": [(19, 4)],
    "exception_history_json_export": [(38, 6)],
    "exception_totals": [(19, 4)],
    "header_amount_audit": [(38, 6), (38, 6), (38, 4)],
    "incremental_order_merge": [(19, 4)],
    "late_arrival_audit": [(38, 4)],
    "line_feed_upsert": [(19, 4), (4, 3), (36, 7)],
    "line_version_history": [(19, 4), (7, 3)],
    "load_sales_order_lines": [(19, 4), (4, 3), (36, 7)],
    "load_sales_orders": [(19, 4), (19, 4), (19, 4), (4, 3), (19, 4)],
    "monthly_backfill_restart": [(38, 4), (38, 4)],
    "never_sold_rolling_by_category": [(19, 4)],
    "never_sold_this_week": [(19, 4)],
    "open_order_aging": [(38, 4)],
    "order_book_csv_round_trip": [(19, 4), (19, 4), (19, 4), (19, 4)],
    "order_exceptions_48h": [(38, 6)],
    "order_exceptions_filtered": [(38, 6)],
    "order_exceptions_sql": [(38, 6)],
    "order_hold_reasons": [(38, 6)],
    "order_promo_rates": [(4, 3)],
    "orphan_screen": [(38, 6)],
    "overlay_access_paths": [(38, 7)],
    "overlay_window_load": [(38, 4)],
    "price_outlier_lines": [(19, 4), (19, 4)],
    "promo_performance": [(38, 4), (38, 4)],
    "quarantine_replay": [(19, 4)],
    "ready_orders_with_exceptions": [(38, 6), (19, 4)],
    "ready_to_ship_filtered": [(19, 4)],
    "ready_to_ship_last_24h": [(19, 4)],
    "ready_to_ship_today": [(19, 4)],
    "reconcile_order_totals": [(19, 4), (38, 7), (38, 7)],
    "restate_corrected_orders": [(19, 4), (19, 4), (4, 3), (4, 3)],
    "revenue_at_risk_rollup": [(38, 6), (38, 6)],
    "sellable_catalog": [(19, 4)],
    "stage_order_lines": [(19, 4), (5, 4), (19, 4), (4, 3), (19, 4)],
    "stage_orders": [(19, 4), (19, 4), (19, 4), (4, 3), (19, 4)],
    "stage_products": [(19, 4), (19, 4), (8, 2)],
    "stream_exception_trend": [(38, 6)],
    "stream_line_ingest": [(36, 7)],
    "stream_line_upsert": [(19, 4), (7, 3)],
    "stream_orders_without_lines": [(19, 4)],
    "stream_ready_orders": [(19, 4)],
    "stream_rolling_order_volume": [(38, 4), (19, 4)],
    "tax_region_monthly_totals": [(38, 4), (38, 4), (38, 4)],
    "top_orders": [(19, 4), (19, 4), (19, 4), (19, 4)],
    "top_orders_csv_export": [(19, 4)],
    "top_products_by_territory": [(38, 6)],
}
