-- Typed staging projection of order lines with exact dollar prices.
select line_item_id, order_id, product_id, quantity,
       cast(cast(unit_price_in_cents as decimal(18,0)) * 0.01 as decimal(18,2)) as unit_price,
       line_status, loaded_at
from order_lines
