-- Daily revenue of real orders from the first-shipment order fact.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
      qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
sl as (select * from shipment_lines where shipment_line_item_id is not null
       qualify row_number() over (partition by shipment_line_item_id order by loaded_at desc) = 1),
first_ship as (select order_id, shipment_id from s
               qualify row_number() over (partition by order_id order by shipped_at asc nulls last, shipment_id asc) = 1),
first_cents as (
  select f.order_id, sum(sl.quantity_shipped * l.unit_price_in_cents) as cents
  from first_ship f join sl on sl.shipment_id = f.shipment_id join l on l.line_item_id = sl.line_item_id
  group by f.order_id)
select cast(o.ordered_at as date) as order_date,
       cast(cast(sum(fc.cents) as decimal(28,0)) * 0.01 as decimal(28,2)) as daily_revenue,
       count(distinct o.order_id) as orders
from o left join first_cents fc on fc.order_id = o.order_id
where lower(o.is_test) is distinct from 'true'
group by 1 order by 1
