-- Order fact as documented: measures over all current lines of the order.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
      qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
m as (select * from merchants where merchant_id is not null
      qualify row_number() over (partition by merchant_id order by loaded_at desc) = 1),
lm as (select order_id, count(*) as line_count, sum(quantity) as total_quantity,
              sum(quantity * unit_price_in_cents) as cents
       from l group by order_id),
sm as (select order_id, min(shipped_at) as shipped_at, count(*) as n from s group by order_id)
select o.order_id, o.merchant_id, m.merchant_name, o.customer_id, m.customer_type, o.order_status,
       case when lower(o.is_test) = 'true' then true when lower(o.is_test) = 'false' then false end as is_test,
       o.ordered_at, o.paid_at, sm.shipped_at,
       cast(coalesce(sm.n, 0) as bigint) as shipment_count,
       cast(coalesce(lm.line_count, 0) as bigint) as line_count,
       cast(lm.total_quantity as bigint) as total_quantity,
       cast(cast(lm.cents as decimal(28,0)) * 0.01 as decimal(18,2)) as revenue,
       timestamp '2026-09-01 00:00:00' as created_at_dwh,
       timestamp '2026-09-01 00:00:00' as updated_at_dwh
from o
left join lm on lm.order_id = o.order_id
left join sm on sm.order_id = o.order_id
left join m on m.merchant_id = o.merchant_id
