-- Latest landed version of every order.
select * from shop_orders where order_id is not null
qualify row_number() over (partition by order_id order by loaded_at desc) = 1
