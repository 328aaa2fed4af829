-- Orders whose status contradicts their lines.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
c as (select distinct order_id from l where line_status = 'cancelled' and order_id is not null)
select order_id, 'shipped_with_cancelled_line' as kind from o
where order_status = 'shipped' and order_id in (select order_id from c)
union all
select order_id, 'partially_cancelled_without_cancelled_line' from o
where order_status = 'partially_cancelled' and order_id not in (select order_id from c)
