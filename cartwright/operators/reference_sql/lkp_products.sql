-- Current product dimension with exact dollar list prices.
select product_id, product_name,
       cast(cast(list_price_in_cents as decimal(18,0)) * 0.01 as decimal(18,2)) as list_price
from products where product_id is not null
qualify row_number() over (partition by product_id order by loaded_at desc) = 1
