-- Events reported by storefront and payments feeds with different sums.
with sf as (select * from refunds_storefront qualify row_number() over (partition by refund_id order by loaded_at) = 1),
pm as (select * from refunds_payments qualify row_number() over (partition by refund_id order by loaded_at) = 1),
s as (select order_id, refunded_at as t, sum(amount_in_cents) as v from sf group by all),
p as (select order_id, processed_at as t, sum(amount_in_cents) as v from pm group by all)
select s.order_id, s.t as refunded_at, cast(s.v as bigint) as storefront_cents,
       cast(p.v as bigint) as payments_cents, cast(p.v - s.v as bigint) as difference
from s join p on p.order_id = s.order_id and p.t = s.t
where s.v <> p.v
