-- Booked fact after one change-driven refresh per landing day: every order is
-- stamped with the midnight after its latest landed row.
with o as (select * from shop_orders where order_id is not null
  qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
  qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
  qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
m as (select * from merchants where merchant_id is not null
  qualify row_number() over (partition by merchant_id order by loaded_at desc) = 1),
lm as (select order_id, count(*) as line_count, sum(quantity) as total_quantity,
         sum(quantity * unit_price_in_cents) as cents from l group by order_id),
sm as (select order_id, min(shipped_at) as shipped_at, count(*) as n from s group by order_id),
booked as (
  select o.order_id, o.merchant_id, m.merchant_name, o.customer_id, m.customer_type, o.order_status,
         case when lower(o.is_test) = 'true' then true when lower(o.is_test) = 'false' then false end as is_test,
         o.ordered_at, o.paid_at, sm.shipped_at,
         cast(coalesce(sm.n, 0) as bigint) as shipment_count,
         cast(coalesce(lm.line_count, 0) as bigint) as line_count,
         cast(lm.total_quantity as bigint) as total_quantity,
         cast(cast(lm.cents as decimal(28,0)) * 0.01 as decimal(18,2)) as revenue,
         null as created_at_dwh, null as updated_at_dwh
  from o o left join lm lm on lm.order_id = o.order_id
  left join sm sm on sm.order_id = o.order_id
  left join m m on m.merchant_id = o.merchant_id),
s_all as (select * from shipments where shipment_id is not null
  qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
touched as (
  select order_id, loaded_at from shop_orders
  union all select order_id, loaded_at from order_lines
  union all select order_id, loaded_at from shipments
  union all select s.order_id, sl.loaded_at from shipment_lines sl
            join shipments s on s.shipment_id = sl.shipment_id),
last_touch as (select order_id, cast(cast(max(loaded_at) as date) + interval 1 day as timestamp) as stamp
               from touched where order_id is not null group by order_id)
select b.order_id, b.merchant_id, b.merchant_name, b.customer_id, b.customer_type, b.order_status,
       b.is_test, b.ordered_at, b.paid_at, b.shipped_at, b.shipment_count, b.line_count,
       b.total_quantity, b.revenue, t.stamp as created_at_dwh, t.stamp as updated_at_dwh
from booked b join last_touch t on t.order_id = b.order_id
