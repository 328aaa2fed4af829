-- Rows in, loaded and quarantined per feed under the validation rules.
select 'merchants' as feed, count(*) as rows_in, count(*) filter (where not (merchant_id is null or merchant_name is null)) as rows_loaded, count(*) filter (where merchant_id is null or merchant_name is null) as rows_quarantined from merchants
union all
select 'products' as feed, count(*) as rows_in, count(*) filter (where not (product_id is null or list_price_in_cents is null or list_price_in_cents < 0)) as rows_loaded, count(*) filter (where product_id is null or list_price_in_cents is null or list_price_in_cents < 0) as rows_quarantined from products
union all
select 'shop_orders' as feed, count(*) as rows_in, count(*) filter (where not (order_id is null or order_status is null or order_status not in ('cancelled', 'pending', 'partially_shipped', 'shipped', 'partially_cancelled') or ordered_at is null)) as rows_loaded, count(*) filter (where order_id is null or order_status is null or order_status not in ('cancelled', 'pending', 'partially_shipped', 'shipped', 'partially_cancelled') or ordered_at is null) as rows_quarantined from shop_orders
union all
select 'order_lines' as feed, count(*) as rows_in, count(*) filter (where not (line_item_id is null or order_id is null or unit_price_in_cents is null or quantity is null or quantity < 1 or unit_price_in_cents < 0)) as rows_loaded, count(*) filter (where line_item_id is null or order_id is null or unit_price_in_cents is null or quantity is null or quantity < 1 or unit_price_in_cents < 0) as rows_quarantined from order_lines
union all
select 'shipments' as feed, count(*) as rows_in, count(*) filter (where not (shipment_id is null or order_id is null)) as rows_loaded, count(*) filter (where shipment_id is null or order_id is null) as rows_quarantined from shipments
union all
select 'shipment_lines' as feed, count(*) as rows_in, count(*) filter (where not (shipment_line_item_id is null or shipment_id is null or line_item_id is null or quantity_shipped is null or quantity_shipped < 0)) as rows_loaded, count(*) filter (where shipment_line_item_id is null or shipment_id is null or line_item_id is null or quantity_shipped is null or quantity_shipped < 0) as rows_quarantined from shipment_lines
