-- Child references that name no parent row of any version.
select 'shop_orders.merchant_id->merchants.merchant_id' as relation, merchant_id as value, count(*) as n_rows
from shop_orders where merchant_id is not null and merchant_id not in (select merchant_id from merchants where merchant_id is not null) group by 2
union all
select 'order_lines.order_id->shop_orders.order_id', order_id, count(*)
from order_lines where order_id is not null and order_id not in (select order_id from shop_orders where order_id is not null) group by 2
union all
select 'order_lines.product_id->products.product_id', product_id, count(*)
from order_lines where product_id is not null and product_id not in (select product_id from products where product_id is not null) group by 2
union all
select 'shipments.order_id->shop_orders.order_id', order_id, count(*)
from shipments where order_id is not null and order_id not in (select order_id from shop_orders where order_id is not null) group by 2
union all
select 'shipment_lines.shipment_id->shipments.shipment_id', shipment_id, count(*)
from shipment_lines where shipment_id is not null and shipment_id not in (select shipment_id from shipments where shipment_id is not null) group by 2
union all
select 'shipment_lines.line_item_id->order_lines.line_item_id', line_item_id, count(*)
from shipment_lines where line_item_id is not null and line_item_id not in (select line_item_id from order_lines where line_item_id is not null) group by 2
union all
select 'refunds_storefront.order_id->shop_orders.order_id', order_id, count(*)
from refunds_storefront where order_id is not null and order_id not in (select order_id from shop_orders where order_id is not null) group by 2
union all
select 'refunds_storefront.line_item_id->order_lines.line_item_id', line_item_id, count(*)
from refunds_storefront where line_item_id is not null and line_item_id not in (select line_item_id from order_lines where line_item_id is not null) group by 2
union all
select 'refunds_payments.order_id->shop_orders.order_id', order_id, count(*)
from refunds_payments where order_id is not null and order_id not in (select order_id from shop_orders where order_id is not null) group by 2
union all
select 'refunds_pos.order_id->shop_orders.order_id', order_id, count(*)
from refunds_pos where order_id is not null and order_id not in (select order_id from shop_orders where order_id is not null) group by 2
