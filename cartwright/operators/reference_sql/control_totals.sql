-- Control totals of line revenue: all current lines, and real orders' lines.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1)
select cast(cast(sum(quantity * unit_price_in_cents) as decimal(28,0)) * 0.01 as decimal(28,2)) as total_all,
       cast(cast(sum(case when order_id in (select order_id from o where lower(is_test) is distinct from 'true')
                          then quantity * unit_price_in_cents end) as decimal(28,0)) * 0.01 as decimal(28,2)) as total_non_test
from l
