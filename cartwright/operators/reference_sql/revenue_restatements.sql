-- The booked revenue of each order month, built anew for every close.
with span as (select max(loaded_at) as t from (select loaded_at from shop_orders union all select loaded_at from order_lines)),
closes as (select cast(c as date) as close_date from span,
  unnest(generate_series(timestamp '2024-01-01', date_trunc('month', t) + interval 1 month, interval 1 month)) as g(c)),
o as (select c.close_date, s.* from closes c join shop_orders s on s.loaded_at < c.close_date where order_id is not null
  qualify row_number() over (partition by close_date, order_id order by loaded_at desc) = 1),
l as (select c.close_date, s.* from closes c join order_lines s on s.loaded_at < c.close_date where line_item_id is not null
  qualify row_number() over (partition by close_date, line_item_id order by loaded_at desc) = 1),
v as (select close_date, order_id, sum(quantity * unit_price_in_cents) as cents from l group by all),
r as (select cast(date_trunc('month', o.ordered_at) as date) as order_month, o.close_date, count(*) as orders,
        cast(cast(coalesce(sum(v.cents), 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as revenue
      from o left join v on v.order_id = o.order_id and v.close_date = o.close_date
      where lower(o.is_test) is distinct from 'true' and o.close_date > date_trunc('month', o.ordered_at) group by 1, 2)
select r.order_month, r.close_date, r.orders, r.revenue, cast(r.revenue - coalesce(p.revenue, 0) as decimal(28,2)) as restated
from r left join r p on p.order_month = r.order_month and p.close_date = r.close_date - interval 1 month
