-- Real shipped or partly shipped current orders per merchant.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1)
select merchant_id, count(*) as eligible_orders from o
where lower(is_test) is distinct from 'true' and order_status in ('shipped', 'partially_shipped')
group by merchant_id
