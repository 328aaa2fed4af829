-- Statements one close after the other, from totals that are built anew for each.
with recursive span as (select max(loaded_at) as t from (select loaded_at from shop_orders union all select loaded_at from order_lines
  union all select loaded_at from refunds_storefront union all select loaded_at from refunds_payments union all select loaded_at from refunds_pos)),
closes as (select cast(c as date) as d from span, unnest(generate_series(timestamp '2024-01-01', date_trunc('month', t) + interval 1 month, interval 1 month)) as g(c)),
o as (select c.d, s.* from closes c join shop_orders s on s.loaded_at < c.d where order_id is not null
  qualify row_number() over (partition by d, order_id order by loaded_at desc) = 1),
l as (select c.d, s.* from closes c join order_lines s on s.loaded_at < c.d where line_item_id is not null
  qualify row_number() over (partition by d, line_item_id order by loaded_at desc) = 1),
v as (select d, order_id, sum(quantity * unit_price_in_cents) as cents from l group by all),
sent as (select distinct refund_id, order_id, refunded_at as t, 's' as feed, amount_in_cents as a, loaded_at from refunds_storefront
  union all select distinct refund_id, order_id, processed_at, 'p', amount_in_cents, loaded_at from refunds_payments
  union all select distinct refund_id, order_id, refunded_at, 't', amount_in_cents, loaded_at from refunds_pos),
e as (select c.d, order_id, t, coalesce(sum(a) filter (feed = 's'), 0) as s, coalesce(sum(a) filter (feed = 'p'), 0) as p,
  coalesce(sum(a) filter (feed = 't'), 0) as q from closes c join sent on sent.loaded_at < c.d group by all),
f as (select d, order_id, sum(p + q + case when s = p then 0 else s end) as cents from e group by all),
total as (select o.merchant_id, o.d, coalesce(sum(v.cents), 0) as sales, coalesce(sum(f.cents), 0) as refunds
  from o left join v on v.d = o.d and v.order_id = o.order_id left join f on f.d = o.d and f.order_id = o.order_id
  where o.merchant_id is not null and o.paid_at is not null and lower(o.is_test) is distinct from 'true' group by 1, 2),
begun as (select merchant_id, min(d) as first from total group by 1),
x as (select b.merchant_id, c.d, coalesce(t.sales, 0) as s, coalesce(t.refunds, 0) as r, row_number() over (partition by b.merchant_id order by c.d) as n
  from begun b join closes c on c.d >= b.first left join total t on t.merchant_id = b.merchant_id and t.d = c.d),
y as (select merchant_id, d, n, s - lag(s, 1, 0) over w as s, r - lag(r, 1, 0) over w as r from x window w as (partition by merchant_id order by n)),
z as (select merchant_id, d, n, cast(0 as hugeint) as opening, s, r, least(s - r, 0) as closing from y where n = 1
  union all select y.merchant_id, y.d, y.n, z.closing, y.s, y.r, least(z.closing + y.s - y.r, 0) from z join y on y.merchant_id = z.merchant_id and y.n = z.n + 1)
select merchant_id, d as close_date, cast(cast(opening as decimal(28,0)) * 0.01 as decimal(28,2)) as opening_balance,
  cast(cast(s as decimal(28,0)) * 0.01 as decimal(28,2)) as sales, cast(cast(r as decimal(28,0)) * 0.01 as decimal(28,2)) as refunds,
  cast(cast(greatest(opening + s - r, 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as payout,
  cast(cast(closing as decimal(28,0)) * 0.01 as decimal(28,2)) as closing_balance
from z
