-- Typed staging projection of the order feed, one row per raw row.
select order_id, merchant_id, customer_id, order_status,
       case when lower(is_test) = 'true' then true when lower(is_test) = 'false' then false end as is_test,
       ordered_at, paid_at, loaded_at
from shop_orders
