-- Per real order: first-shipment against booked revenue, gap split by cause.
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
from x where fact_revenue <> booked_revenue
