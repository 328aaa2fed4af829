-- Customers of each first month, counted again in every month in which they ordered.
with o as (select * from shop_orders where order_id is not null
  qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
  qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
r as (select order_id, customer_id, cast(date_trunc('month', ordered_at) as date) as order_month from o where lower(is_test) is distinct from 'true'),
f as (select customer_id, min(order_month) as cohort_month from r group by 1),
v as (select order_id, sum(quantity * unit_price_in_cents) as cents from l group by 1),
size as (select cohort_month, count(*) as n from f group by 1)
select f.cohort_month, r.order_month, count(distinct r.customer_id) as customers, count(*) as orders,
  cast(cast(coalesce(sum(v.cents), 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as revenue,
  count(distinct r.customer_id) / any_value(size.n) as retention
from r join f on f.customer_id = r.customer_id join size on size.cohort_month = f.cohort_month left join v on v.order_id = r.order_id group by 1, 2
