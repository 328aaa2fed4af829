-- Refunds still to come at the start of July 2026, month by month and lag by lag.
with events as (
with sf as (select * from refunds_storefront where loaded_at < timestamp '2026-07-01' qualify row_number() over (partition by refund_id order by loaded_at) = 1),
pm as (select * from refunds_payments where loaded_at < timestamp '2026-07-01' qualify row_number() over (partition by refund_id order by loaded_at) = 1),
ps as (select * from refunds_pos where loaded_at < timestamp '2026-07-01' qualify row_number() over (partition by refund_id order by loaded_at) = 1),
keys as (select order_id, refunded_at as t from sf union select order_id, processed_at from pm
         union select order_id, refunded_at from ps),
s as (select order_id, refunded_at as t, sum(amount_in_cents) as v from sf group by all),
p as (select order_id, processed_at as t, sum(amount_in_cents) as v,
             sum(case when tender_type = 'card' then amount_in_cents else 0 end) as card,
             sum(case when tender_type = 'store_credit' then amount_in_cents else 0 end) as credit
      from pm group by order_id, processed_at),
q as (select order_id, refunded_at as t, sum(amount_in_cents) as v from ps group by all)
select k.order_id, k.t as refunded_at,
       cast(case when coalesce(s.v, 0) = coalesce(p.v, 0) then coalesce(p.v, 0) + coalesce(q.v, 0)
                 else coalesce(s.v, 0) + coalesce(p.v, 0) + coalesce(q.v, 0) end as bigint) as amount_cents,
       cast(coalesce(p.card, 0) as bigint) as card_cents,
       cast(coalesce(p.credit, 0) as bigint) as store_credit_cents,
       concat_ws(',', case when p.v is not null then 'payments' end,
                      case when q.v is not null then 'pos' end,
                      case when s.v is not null then 'storefront' end) as sources
from keys k
left join s on s.order_id is not distinct from k.order_id and s.t is not distinct from k.t
left join p on p.order_id is not distinct from k.order_id and p.t is not distinct from k.t
left join q on q.order_id is not distinct from k.order_id and q.t is not distinct from k.t),
o as (select order_id, is_test, date_trunc('month', ordered_at) as m, ordered_at from shop_orders where order_id is not null and loaded_at < timestamp '2026-07-01'
  qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
r as (select * from o where lower(is_test) is distinct from 'true' and ordered_at < timestamp '2026-07-01'),
g as (select m, greatest(datediff('month', m, e.refunded_at), 0) as lag, e.amount_cents from r join events e on e.order_id = r.order_id
  where e.refunded_at < timestamp '2026-07-01'),
months as (select distinct m, datediff('month', m, timestamp '2026-06-01') as k from r),
c as (select months.m, months.k, j, (select coalesce(sum(amount_cents), 0) from g where g.m = months.m and g.lag <= j) as cents
  from months, unnest(generate_series(0, 60)) as s(j) where j <= months.k),
f as (select a.j, case when sum(a.cents) = 0 then 1 else sum(b.cents) / sum(a.cents) end as factor from c a join c b on b.m = a.m and b.j = a.j + 1 group by 1),
x as (select m, cents, round(cents * coalesce((select product(factor) from f where f.j >= c.k), 1)) as expected from c where j = k)
select cast(m as date) as order_month, cast(cast(cents as decimal(28,0)) * 0.01 as decimal(28,2)) as refunded,
  cast(cast(expected as decimal(28,0)) * 0.01 as decimal(28,2)) as expected_refunds, cast(cast(expected - cents as decimal(28,0)) * 0.01 as decimal(28,2)) as reserve
from x
