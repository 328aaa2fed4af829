-- Refundable cents per eligible order over its lines that are not cancelled.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1)
select l.order_id, cast(sum(l.quantity * l.unit_price_in_cents) as bigint) as total_cents
from l join o on o.order_id = l.order_id
where lower(o.is_test) is distinct from 'true' and o.order_status in ('shipped', 'partially_shipped')
  and l.line_status <> 'cancelled'
group by l.order_id having sum(l.quantity * l.unit_price_in_cents) > 0
