-- Booked revenue of real orders per order month and merchant tier valid at order time.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
v as (select distinct merchant_id, loaded_at, tier from merchants where merchant_id is not null),
h as (select merchant_id, loaded_at as valid_from,
             lead(loaded_at) over (partition by merchant_id order by loaded_at) as valid_to, tier from v),
oc as (select order_id, sum(quantity * unit_price_in_cents) as cents from l group by order_id)
select cast(date_trunc('month', o.ordered_at) as date) as month, h.tier as tier_at_order,
       count(*) as orders,
       cast(cast(sum(oc.cents) as decimal(28,0)) * 0.01 as decimal(28,2)) as revenue
from o
left join h on h.merchant_id = o.merchant_id and h.valid_from <= o.ordered_at
           and (h.valid_to is null or h.valid_to > o.ordered_at)
left join oc on oc.order_id = o.order_id
where lower(o.is_test) is distinct from 'true'
group by 1, 2
