-- Open units of every line, counted anew for each day.
with o as (select * from shop_orders where order_id is not null
  qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
l as (select * from order_lines where line_item_id is not null
  qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
  qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
b as (select * from shipment_lines where shipment_line_item_id is not null
  qualify row_number() over (partition by shipment_line_item_id order by loaded_at desc) = 1),
days as (select cast(d as date) as day from unnest(generate_series(timestamp '2025-01-01', timestamp '2026-08-31', interval 1 day)) as g(d)),
sold as (select l.line_item_id, l.quantity, l.unit_price_in_cents, cast(o.ordered_at as date) as sold from l join o on o.order_id = l.order_id
  where lower(o.is_test) is distinct from 'true' and l.line_status is distinct from 'cancelled'),
shipped as (select b.line_item_id, cast(coalesce(s.shipped_at, s.loaded_at) as date) as gone, b.quantity_shipped from b join s on s.shipment_id = b.shipment_id),
state as (select d.day, x.line_item_id, any_value(x.unit_price_in_cents) as price,
    greatest(any_value(x.quantity) - coalesce(sum(p.quantity_shipped), 0), 0) as units
  from days d join sold x on x.sold <= d.day left join shipped p on p.line_item_id = x.line_item_id and p.gone <= d.day group by 1, 2)
select d.day, count(t.units) filter (where t.units > 0) as open_lines, cast(coalesce(sum(t.units), 0) as bigint) as open_units,
  cast(cast(coalesce(sum(t.units * t.price), 0) as decimal(28,0)) * 0.01 as decimal(28,2)) as open_value
from days d left join state t on t.day = d.day group by 1
