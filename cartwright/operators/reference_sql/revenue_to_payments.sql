-- Each column of the bridge from reported to paid revenue, summed on its own.
with fact as (
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
      qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
sl as (select * from shipment_lines where shipment_line_item_id is not null
       qualify row_number() over (partition by shipment_line_item_id order by loaded_at desc) = 1),
m as (select * from merchants where merchant_id is not null
      qualify row_number() over (partition by merchant_id order by loaded_at desc) = 1),
first_ship as (select order_id, shipment_id, shipped_at from s
               qualify row_number() over (partition by order_id order by shipped_at asc nulls last, shipment_id asc) = 1),
ship_count as (select order_id, count(*) as n from s group by order_id),
measures as (
  select sl.shipment_id, count(distinct sl.line_item_id) as line_count,
         sum(sl.quantity_shipped) as total_quantity,
         sum(sl.quantity_shipped * l.unit_price_in_cents) as cents
  from sl join l on l.line_item_id = sl.line_item_id group by sl.shipment_id)
select o.order_id, o.merchant_id, m.merchant_name, o.customer_id, m.customer_type, o.order_status,
       case when lower(o.is_test) = 'true' then true when lower(o.is_test) = 'false' then false end as is_test,
       o.ordered_at, o.paid_at, f.shipped_at,
       cast(coalesce(c.n, 0) as bigint) as shipment_count,
       cast(coalesce(ms.line_count, 0) as bigint) as line_count,
       cast(ms.total_quantity as bigint) as total_quantity,
       cast(cast(ms.cents as decimal(28,0)) * 0.01 as decimal(18,2)) as revenue,
       timestamp '2026-09-01 00:00:00' as created_at_dwh,
       timestamp '2026-09-01 00:00:00' as updated_at_dwh
from o
left join first_ship f on f.order_id = o.order_id
left join ship_count c on c.order_id = o.order_id
left join measures ms on ms.shipment_id = f.shipment_id
left join m on m.merchant_id = o.merchant_id),
booked as (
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
left join m on m.merchant_id = o.merchant_id),
gaps as (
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
priced as (select s.order_id, sl.shipment_id, sl.quantity_shipped * l.unit_price_in_cents as cents
           from sl join l on l.line_item_id = sl.line_item_id join s on s.shipment_id = sl.shipment_id),
per_order as (select p.order_id,
                     sum(case when p.shipment_id = f.shipment_id then p.cents end) as first_cents,
                     sum(case when p.shipment_id <> f.shipment_id then p.cents end) as later_cents
              from priced p join first_ship f on f.order_id = p.order_id group by p.order_id),
booked as (select order_id, sum(quantity * unit_price_in_cents) as cents from l group by order_id),
x as (select o.order_id,
             cast(cast(coalesce(po.first_cents, 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as fact_revenue,
             cast(cast(coalesce(b.cents, 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as booked_revenue,
             cast(cast(coalesce(po.later_cents, 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as later_shipments
      from o left join per_order po on po.order_id = o.order_id left join booked b on b.order_id = o.order_id
      where lower(o.is_test) is distinct from 'true')
select order_id, fact_revenue, booked_revenue,
       cast(booked_revenue - fact_revenue as decimal(28,2)) as gap, later_shipments,
       cast(booked_revenue - fact_revenue - later_shipments as decimal(28,2)) as never_shipped
from x where fact_revenue <> booked_revenue),
x as (select b.order_id, date_trunc('month', b.ordered_at) as placed, date_trunc('month', b.paid_at) as paid, coalesce(b.revenue, 0) as booked,
    coalesce(f.revenue, 0) as reported, coalesce(g.later_shipments, 0) as later, coalesce(g.never_shipped, 0) as never
  from booked b join fact f on f.order_id = b.order_id left join gaps g on g.order_id = b.order_id where b.is_test is distinct from true),
m as (select placed as month from x union select paid from x where paid is not null)
select cast(month as date) as month,
  cast(coalesce((select sum(reported) from x where placed = month), 0) as decimal(28,2)) as reported_revenue,
  cast(coalesce((select sum(later) from x where placed = month), 0) as decimal(28,2)) as later_shipments,
  cast(coalesce((select sum(never) from x where placed = month), 0) as decimal(28,2)) as never_shipped,
  cast(coalesce((select sum(booked) from x where placed = month), 0) as decimal(28,2)) as booked_revenue,
  cast(coalesce((select sum(booked) from x where placed = month and paid is null), 0) as decimal(28,2)) as unpaid,
  cast(coalesce((select sum(booked) from x where paid = month and placed <> month), 0)
    - coalesce((select sum(booked) from x where placed = month and paid <> month), 0) as decimal(28,2)) as timing,
  cast(coalesce((select sum(booked) from x where paid = month), 0) as decimal(28,2)) as paid_revenue
from m
