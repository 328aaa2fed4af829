-- Orders whose refund events exceed their refundable cents.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
refundable as (
  select l.order_id, sum(l.quantity * l.unit_price_in_cents) as total_cents
  from l join o on o.order_id = l.order_id
  where lower(o.is_test) is distinct from 'true' and o.order_status in ('shipped', 'partially_shipped')
    and l.line_status <> 'cancelled'
  group by l.order_id having sum(l.quantity * l.unit_price_in_cents) > 0),
sf as (select * from refunds_storefront qualify row_number() over (partition by refund_id order by loaded_at) = 1),
pm as (select * from refunds_payments qualify row_number() over (partition by refund_id order by loaded_at) = 1),
ps as (select * from refunds_pos qualify row_number() over (partition by refund_id order by loaded_at) = 1),
keys as (select order_id, refunded_at as t from sf union select order_id, processed_at from pm
         union select order_id, refunded_at from ps),
s as (select order_id, refunded_at as t, sum(amount_in_cents) as v from sf group by all),
p as (select order_id, processed_at as t, sum(amount_in_cents) as v from pm group by all),
q as (select order_id, refunded_at as t, sum(amount_in_cents) as v from ps group by all),
ev as (select k.order_id,
              case when coalesce(s.v, 0) = coalesce(p.v, 0) then coalesce(p.v, 0) + coalesce(q.v, 0)
                   else coalesce(s.v, 0) + coalesce(p.v, 0) + coalesce(q.v, 0) end as amount
       from keys k
       left join s on s.order_id = k.order_id and s.t = k.t
       left join p on p.order_id = k.order_id and p.t = k.t
       left join q on q.order_id = k.order_id and q.t = k.t),
refunded as (select order_id, sum(amount) as cents from ev group by order_id)
select r.order_id, cast(r.cents as bigint) as refunded_cents,
       cast(coalesce(f.total_cents, 0) as bigint) as refundable_cents,
       cast(r.cents - coalesce(f.total_cents, 0) as bigint) as excess_cents
from refunded r left join refundable f on f.order_id = r.order_id
where r.cents > coalesce(f.total_cents, 0)
