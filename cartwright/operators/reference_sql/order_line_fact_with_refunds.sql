-- The line fact with the refunds allocated to each line.
with refund_fact as (
with sf as (select * from refunds_storefront qualify row_number() over (partition by refund_id order by loaded_at) = 1),
pm as (select * from refunds_payments qualify row_number() over (partition by refund_id order by loaded_at) = 1),
ps as (select * from refunds_pos qualify row_number() over (partition by refund_id order by loaded_at) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
keys as (select order_id, refunded_at as t from sf union select order_id, processed_at from pm
         union select order_id, refunded_at from ps),
s as (select order_id, refunded_at as t, sum(amount_in_cents) as v from sf group by all),
p as (select order_id, processed_at as t, sum(amount_in_cents) as v from pm group by all),
q as (select order_id, refunded_at as t, sum(amount_in_cents) as v from ps group by all),
ev as (select k.order_id, k.t, coalesce(s.v, 0) as sv,
              case when coalesce(s.v, 0) = coalesce(p.v, 0) then coalesce(p.v, 0) + coalesce(q.v, 0)
                   else coalesce(s.v, 0) + coalesce(p.v, 0) + coalesce(q.v, 0) end as amount
       from keys k
       left join s on s.order_id = k.order_id and s.t = k.t
       left join p on p.order_id = k.order_id and p.t = k.t
       left join q on q.order_id = k.order_id and q.t = k.t),
rest as (select order_id, t, amount - sv as r from ev where amount - sv > 0),
w as (select order_id, line_item_id, quantity * unit_price_in_cents as wt from l
      where line_status <> 'cancelled' and quantity * unit_price_in_cents > 0),
shares as (select rest.order_id, rest.t, w.line_item_id, rest.r, w.wt,
                  sum(w.wt) over (partition by rest.order_id, rest.t) as tw
           from rest join w on w.order_id = rest.order_id),
floored as (select *, (r * wt) // tw as base, (r * wt) - ((r * wt) // tw) * tw as rem from shares),
ranked as (select *, r - sum(base) over (partition by order_id, t) as leftover,
                  row_number() over (partition by order_id, t order by rem desc, line_item_id asc) as rk
           from floored),
alloc as (
  select order_id, t, line_item_id, base + case when rk <= leftover then 1 else 0 end as cents from ranked
  union all
  select order_id, t, null, r from rest where order_id not in (select order_id from w where order_id is not null)
  union all
  select order_id, refunded_at, line_item_id, amount_in_cents from sf)
select order_id, t as refunded_at, line_item_id, cast(sum(cents) as bigint) as refund_cents
from alloc group by order_id, t, line_item_id having sum(cents) > 0),
l as (select * from order_lines where line_item_id is not null
  qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
f as (select line_item_id, count(*) as n, sum(refund_cents) as cents, max(refunded_at) as latest from refund_fact group by 1),
x as (select l.*, cast(cast(l.quantity * l.unit_price_in_cents as decimal(28,0)) * 0.01 as decimal(18,2)) as line_revenue,
  coalesce(f.n, 0) as refund_count, cast(cast(coalesce(f.cents, 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as refunded, f.latest as last_refunded_at
  from l left join f on f.line_item_id = l.line_item_id)
select line_item_id, order_id, product_id, quantity, line_revenue, refund_count, refunded, last_refunded_at,
  cast(line_revenue - refunded as decimal(28,2)) as net_revenue from x
