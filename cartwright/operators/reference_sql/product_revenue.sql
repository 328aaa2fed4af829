-- Units, booked revenue and orders per product over real orders' lines.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
p as (select * from products where product_id is not null
      qualify row_number() over (partition by product_id order by loaded_at desc) = 1),
agg as (select l.product_id, sum(l.quantity) as units, sum(l.quantity * l.unit_price_in_cents) as cents,
               count(distinct l.order_id) as orders
        from l where l.order_id in (select order_id from o where lower(is_test) is distinct from 'true')
        group by l.product_id)
select a.product_id, p.product_name, cast(a.units as bigint) as units,
       cast(cast(a.cents as decimal(28,0)) * 0.01 as decimal(28,2)) as revenue, a.orders
from agg a left join p on p.product_id = a.product_id
