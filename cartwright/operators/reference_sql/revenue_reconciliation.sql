-- First-shipment fact revenue against summed line revenue of real orders.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
real as (select * from o where lower(is_test) is distinct from 'true'),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
      qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
sl as (select * from shipment_lines where shipment_line_item_id is not null
       qualify row_number() over (partition by shipment_line_item_id order by loaded_at desc) = 1),
first_ship as (select order_id, shipment_id from s
               qualify row_number() over (partition by order_id order by shipped_at asc nulls last, shipment_id asc) = 1),
fact_cents as (select sum(sl.quantity_shipped * l.unit_price_in_cents) as cents
               from real r join first_ship f on f.order_id = r.order_id
               join sl on sl.shipment_id = f.shipment_id join l on l.line_item_id = sl.line_item_id),
line_cents as (select sum(quantity * unit_price_in_cents) as cents from l
               where order_id in (select order_id from real)),
t as (select cast(cast((select cents from fact_cents) as decimal(28,0)) * 0.01 as decimal(28,2)) as total_revenue,
             cast(cast((select cents from line_cents) as decimal(28,0)) * 0.01 as decimal(28,2)) as expected_revenue)
select total_revenue, expected_revenue, cast(expected_revenue - total_revenue as decimal(28,2)) as discrepancy
from t where abs(expected_revenue - total_revenue) > 1.00
