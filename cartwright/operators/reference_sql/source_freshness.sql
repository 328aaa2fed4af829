-- Freshness grade of each raw feed at the default run time.
with latest as (
  select 'merchants' as feed, max(loaded_at) as t from merchants union all
  select 'products', max(loaded_at) from products union all
  select 'shop_orders', max(loaded_at) from shop_orders union all
  select 'order_lines', max(loaded_at) from order_lines union all
  select 'shipments', max(loaded_at) from shipments union all
  select 'shipment_lines', max(loaded_at) from shipment_lines union all
  select 'refunds_storefront', max(loaded_at) from refunds_storefront union all
  select 'refunds_payments', max(loaded_at) from refunds_payments union all
  select 'refunds_pos', max(loaded_at) from refunds_pos),
aged as (select feed, t as latest_loaded_at,
                cast(epoch_us(timestamp '2026-09-01 00:00:00') - epoch_us(t) as double) / 3600000000.0 as age_hours
         from latest)
select feed, latest_loaded_at, age_hours,
       case when age_hours <= 24 then 'pass' when age_hours <= 48 then 'warn' else 'error' end as status
from aged
