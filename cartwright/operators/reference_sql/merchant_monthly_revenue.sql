-- Booked revenue and orders per merchant and order month, with current attributes.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
m as (select * from merchants where merchant_id is not null
      qualify row_number() over (partition by merchant_id order by loaded_at desc) = 1),
oc as (select order_id, sum(quantity * unit_price_in_cents) as cents from l group by order_id),
agg as (select o.merchant_id, cast(date_trunc('month', o.ordered_at) as date) as month,
               count(distinct o.order_id) as orders, sum(oc.cents) as cents
        from o left join oc on oc.order_id = o.order_id
        where lower(o.is_test) is distinct from 'true' group by 1, 2)
select a.merchant_id, a.month, m.merchant_name, m.customer_type, m.tier, a.orders,
       cast(cast(a.cents as decimal(28,0)) * 0.01 as decimal(28,2)) as revenue
from agg a left join m on m.merchant_id = a.merchant_id
