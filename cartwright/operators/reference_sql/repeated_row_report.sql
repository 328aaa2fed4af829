-- Repetition profile of each raw feed; DISTINCT treats NULLs as equal.
select 'merchants' as feed, count(*) as rows,
       count(*) filter (where merchant_id is null) as null_keys,
       count(distinct merchant_id) as keys,
       (select count(*) from (select merchant_id from merchants where merchant_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select merchant_id from (select distinct * from merchants) d where merchant_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from merchants)) as exact_repeat_rows
from merchants
union all
select 'products' as feed, count(*) as rows,
       count(*) filter (where product_id is null) as null_keys,
       count(distinct product_id) as keys,
       (select count(*) from (select product_id from products where product_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select product_id from (select distinct * from products) d where product_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from products)) as exact_repeat_rows
from products
union all
select 'shop_orders' as feed, count(*) as rows,
       count(*) filter (where order_id is null) as null_keys,
       count(distinct order_id) as keys,
       (select count(*) from (select order_id from shop_orders where order_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select order_id from (select distinct * from shop_orders) d where order_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from shop_orders)) as exact_repeat_rows
from shop_orders
union all
select 'order_lines' as feed, count(*) as rows,
       count(*) filter (where line_item_id is null) as null_keys,
       count(distinct line_item_id) as keys,
       (select count(*) from (select line_item_id from order_lines where line_item_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select line_item_id from (select distinct * from order_lines) d where line_item_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from order_lines)) as exact_repeat_rows
from order_lines
union all
select 'shipments' as feed, count(*) as rows,
       count(*) filter (where shipment_id is null) as null_keys,
       count(distinct shipment_id) as keys,
       (select count(*) from (select shipment_id from shipments where shipment_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select shipment_id from (select distinct * from shipments) d where shipment_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from shipments)) as exact_repeat_rows
from shipments
union all
select 'shipment_lines' as feed, count(*) as rows,
       count(*) filter (where shipment_line_item_id is null) as null_keys,
       count(distinct shipment_line_item_id) as keys,
       (select count(*) from (select shipment_line_item_id from shipment_lines where shipment_line_item_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select shipment_line_item_id from (select distinct * from shipment_lines) d where shipment_line_item_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from shipment_lines)) as exact_repeat_rows
from shipment_lines
union all
select 'refunds_storefront' as feed, count(*) as rows,
       count(*) filter (where refund_id is null) as null_keys,
       count(distinct refund_id) as keys,
       (select count(*) from (select refund_id from refunds_storefront where refund_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select refund_id from (select distinct * from refunds_storefront) d where refund_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from refunds_storefront)) as exact_repeat_rows
from refunds_storefront
union all
select 'refunds_payments' as feed, count(*) as rows,
       count(*) filter (where refund_id is null) as null_keys,
       count(distinct refund_id) as keys,
       (select count(*) from (select refund_id from refunds_payments where refund_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select refund_id from (select distinct * from refunds_payments) d where refund_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from refunds_payments)) as exact_repeat_rows
from refunds_payments
union all
select 'refunds_pos' as feed, count(*) as rows,
       count(*) filter (where refund_id is null) as null_keys,
       count(distinct refund_id) as keys,
       (select count(*) from (select refund_id from refunds_pos where refund_id is not null group by 1 having count(*) >= 2)) as repeated_keys,
       (select count(*) from (select refund_id from (select distinct * from refunds_pos) d where refund_id is not null group by 1 having count(*) >= 2)) as conflicting_keys,
       count(*) - (select count(*) from (select distinct * from refunds_pos)) as exact_repeat_rows
from refunds_pos
