-- Typed staging projection of products with exact dollar list prices.
select product_id, product_name,
       cast(cast(list_price_in_cents as decimal(18,0)) * 0.01 as decimal(18,2)) as list_price, loaded_at
from products
