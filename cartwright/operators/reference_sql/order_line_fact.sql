-- One row per current line with exact revenue, stamped with the default run time.
with l as (
  select * from order_lines where line_item_id is not null
  qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1)
select line_item_id, order_id, product_id, quantity,
       cast(cast(unit_price_in_cents as decimal(18,0)) * 0.01 as decimal(18,2)) as unit_price,
       cast(cast(quantity * unit_price_in_cents as decimal(18,0)) * 0.01 as decimal(18,2)) as line_revenue,
       timestamp '2026-09-01 00:00:00' as created_at_dwh,
       timestamp '2026-09-01 00:00:00' as updated_at_dwh
from l
