-- Order ids held by more than one raw order row.
select order_id as value, count(*) as n_records from shop_orders
where order_id is not null group by order_id having count(*) > 1
