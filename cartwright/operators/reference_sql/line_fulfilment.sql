-- Shipped against ordered quantity for every current line.
with l as (select * from order_lines where line_item_id is not null
           qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
sl as (select * from shipment_lines where shipment_line_item_id is not null
       qualify row_number() over (partition by shipment_line_item_id order by loaded_at desc) = 1),
shipped as (select line_item_id, sum(quantity_shipped) as q from sl group by line_item_id)
select l.line_item_id, l.quantity, cast(coalesce(s.q, 0) as bigint) as shipped,
       case when coalesce(s.q, 0) = 0 then 'none'
            when coalesce(s.q, 0) < l.quantity then 'partial'
            when coalesce(s.q, 0) = l.quantity then 'full' else 'over' end as state
from l left join shipped s on s.line_item_id = l.line_item_id
