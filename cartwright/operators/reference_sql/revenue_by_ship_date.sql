-- Shipped revenue per ship date over real orders' dated shipments.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
      qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
sl as (select * from shipment_lines where shipment_line_item_id is not null
       qualify row_number() over (partition by shipment_line_item_id order by loaded_at desc) = 1),
counted as (select s.* from s where s.shipped_at is not null and s.order_id in
            (select order_id from o where lower(is_test) is distinct from 'true')),
per_ship as (select sl.shipment_id, sum(sl.quantity_shipped) as units,
                    sum(sl.quantity_shipped * l.unit_price_in_cents) as cents
             from sl join l on l.line_item_id = sl.line_item_id group by sl.shipment_id)
select cast(c.shipped_at as date) as ship_date, count(*) as shipments,
       cast(sum(p.units) as bigint) as units,
       cast(cast(sum(p.cents) as decimal(28,0)) * 0.01 as decimal(28,2)) as shipped_revenue
from counted c left join per_ship p on p.shipment_id = c.shipment_id
group by 1
