WITH filled AS (
    SELECT 'tran_feed' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT loc, loc_type, tran_code, tran_id FROM tran_feed)
    UNION ALL BY NAME
    SELECT 'stock_ledger' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT loc, loc_type, tran_code, tran_id FROM stock_ledger)
    UNION ALL BY NAME
    SELECT 'code_rules' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT code FROM code_rules)
    UNION ALL BY NAME
    SELECT 'item_catalog' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT dept, item, item_class, subclass FROM item_catalog)
    UNION ALL BY NAME
    SELECT 'item_sources' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT item, origin_country_id, supplier FROM item_sources)
    UNION ALL BY NAME
    SELECT 'cost_history' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT active_date, item, loc, origin_country_id, supplier FROM cost_history)
    UNION ALL BY NAME
    SELECT 'price_events' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT item FROM price_events)
    UNION ALL BY NAME
    SELECT 'item_expenses' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT item, supplier FROM item_expenses)
    UNION ALL BY NAME
    SELECT 'fx_rates' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT from_currency, to_currency FROM fx_rates)
    UNION ALL BY NAME
    SELECT 'transfer_docs' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT create_date, from_loc, from_loc_type, status, to_loc, to_loc_type, tsf_no
        FROM transfer_docs)
    UNION ALL BY NAME
    SELECT 'shipment_lines' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT item, shipment FROM shipment_lines)
    UNION ALL BY NAME
    SELECT 'item_stock' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT item, loc, loc_type FROM item_stock)
)
SELECT table_name, 'required' AS rule, column_names, n_rows, n_rows - n_filled AS n_breaches
FROM filled UNPIVOT (n_filled FOR column_names IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
UNION ALL SELECT 'tran_feed', 'unique', 'tran_id', count(*),
    count(*) - count(DISTINCT row(tran_id)) FROM tran_feed
UNION ALL SELECT 'stock_ledger', 'unique', 'tran_id', count(*),
    count(*) - count(DISTINCT row(tran_id)) FROM stock_ledger
UNION ALL SELECT 'item_catalog', 'unique', 'item', count(*),
    count(*) - count(DISTINCT row(item)) FROM item_catalog
UNION ALL SELECT 'item_sources', 'unique', 'item, supplier, origin_country_id', count(*),
    count(*) - count(DISTINCT row(item, supplier, origin_country_id)) FROM item_sources
UNION ALL SELECT 'transfer_docs', 'unique', 'tsf_no', count(*),
    count(*) - count(DISTINCT row(tsf_no)) FROM transfer_docs
UNION ALL SELECT 'item_stock', 'unique', 'item, loc', count(*),
    count(*) - count(DISTINCT row(item, loc)) FROM item_stock
