-- Each current order with the merchant attributes valid when it was placed.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
v as (select distinct merchant_id, loaded_at, customer_type, tier from merchants where merchant_id is not null),
h as (select merchant_id, loaded_at as valid_from,
             lead(loaded_at) over (partition by merchant_id order by loaded_at) as valid_to,
             customer_type, tier from v)
select o.order_id, o.merchant_id, o.ordered_at,
       h.tier as tier_at_order, h.customer_type as customer_type_at_order, c.tier as tier_current
from o
left join h on h.merchant_id = o.merchant_id and h.valid_from <= o.ordered_at
           and (h.valid_to is null or h.valid_to > o.ordered_at)
left join h c on c.merchant_id = o.merchant_id and c.valid_to is null
