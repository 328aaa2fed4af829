-- Per shipment of a known order: distinct lines, units and revenue carried.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
      qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
sl as (select * from shipment_lines where shipment_line_item_id is not null
       qualify row_number() over (partition by shipment_line_item_id order by loaded_at desc) = 1),
measures as (
  select sl.shipment_id, count(distinct sl.line_item_id) as line_count,
         sum(sl.quantity_shipped) as total_quantity,
         sum(sl.quantity_shipped * l.unit_price_in_cents) as cents
  from sl join l on l.line_item_id = sl.line_item_id group by sl.shipment_id)
select s.shipment_id, s.order_id, s.shipped_at,
       cast(coalesce(ms.line_count, 0) as bigint) as line_count,
       cast(ms.total_quantity as bigint) as total_quantity,
       cast(cast(ms.cents as decimal(28,0)) * 0.01 as decimal(28,2)) as shipment_revenue
from s left join measures ms on ms.shipment_id = s.shipment_id
where s.order_id in (select order_id from o)
