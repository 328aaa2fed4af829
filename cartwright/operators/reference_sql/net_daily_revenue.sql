-- Booked revenue per order day beside refunds per refund day, real orders only.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
real as (select * from o where lower(is_test) is distinct from 'true'),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
sf as (select * from refunds_storefront qualify row_number() over (partition by refund_id order by loaded_at) = 1),
pm as (select * from refunds_payments qualify row_number() over (partition by refund_id order by loaded_at) = 1),
ps as (select * from refunds_pos qualify row_number() over (partition by refund_id order by loaded_at) = 1),
keys as (select order_id, refunded_at as t from sf union select order_id, processed_at from pm
         union select order_id, refunded_at from ps),
s as (select order_id, refunded_at as t, sum(amount_in_cents) as v from sf group by all),
p as (select order_id, processed_at as t, sum(amount_in_cents) as v from pm group by all),
q as (select order_id, refunded_at as t, sum(amount_in_cents) as v from ps group by all),
ev as (select k.order_id, k.t,
              case when coalesce(s.v, 0) = coalesce(p.v, 0) then coalesce(p.v, 0) + coalesce(q.v, 0)
                   else coalesce(s.v, 0) + coalesce(p.v, 0) + coalesce(q.v, 0) end as amount
       from keys k
       left join s on s.order_id = k.order_id and s.t = k.t
       left join p on p.order_id = k.order_id and p.t = k.t
       left join q on q.order_id = k.order_id and q.t = k.t),
gross as (select cast(r.ordered_at as date) as day, sum(l.quantity * l.unit_price_in_cents) as cents
          from real r left join l on l.order_id = r.order_id group by 1),
refs as (select cast(t as date) as day, sum(amount) as cents from ev
         where order_id in (select order_id from real) group by 1),
days as (select day from gross union select day from refs)
select d.day,
       cast(cast(coalesce(g.cents, 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as gross_revenue,
       cast(cast(coalesce(r.cents, 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as refunds,
       cast(cast(coalesce(g.cents, 0) - coalesce(r.cents, 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as net_revenue
from days d left join gross g on g.day = d.day left join refs r on r.day = d.day
