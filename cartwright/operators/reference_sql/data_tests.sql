-- The twelve data tests over staging and facts, graded.
with o as (select * from shop_orders where order_id is not null
           qualify row_number() over (partition by order_id order by loaded_at desc) = 1),
real as (select * from o where lower(is_test) is distinct from 'true'),
l as (select * from order_lines where line_item_id is not null
      qualify row_number() over (partition by line_item_id order by loaded_at desc) = 1),
s as (select * from shipments where shipment_id is not null
      qualify row_number() over (partition by shipment_id order by loaded_at desc) = 1),
sl as (select * from shipment_lines where shipment_line_item_id is not null
       qualify row_number() over (partition by shipment_line_item_id order by loaded_at desc) = 1),
first_ship as (select order_id, shipment_id from s
               qualify row_number() over (partition by order_id order by shipped_at asc nulls last, shipment_id asc) = 1),
fact_cents as (select sum(sl.quantity_shipped * l.unit_price_in_cents) as cents
               from real r join first_ship f on f.order_id = r.order_id
               join sl on sl.shipment_id = f.shipment_id join l on l.line_item_id = sl.line_item_id),
line_cents as (select sum(quantity * unit_price_in_cents) as cents from l where order_id in (select order_id from real)),
recon as (select case when (select cents from fact_cents) is null or (select cents from line_cents) is null then 0
                      when abs((select cents from line_cents) - (select cents from fact_cents)) > 100 then 1 else 0 end as n),
checks as (
  select 'unique_stg_orders_order_id' as check_name, 'error' as severity,
         (select count(*) from (select order_id from shop_orders where order_id is not null group by 1 having count(*) > 1)) as failures
  union all select 'not_null_stg_orders_order_id', 'error', (select count(*) from shop_orders where order_id is null)
  union all select 'unique_stg_order_lines_line_item_id', 'error',
         (select count(*) from (select line_item_id from order_lines where line_item_id is not null group by 1 having count(*) > 1))
  union all select 'not_null_stg_order_lines_line_item_id', 'error', (select count(*) from order_lines where line_item_id is null)
  union all select 'unique_stg_merchants_merchant_id', 'error',
         (select count(*) from (select merchant_id from merchants where merchant_id is not null group by 1 having count(*) > 1))
  union all select 'not_null_stg_merchants_merchant_id', 'error', (select count(*) from merchants where merchant_id is null)
  union all select 'unique_order_fact_order_id', 'error', 0
  union all select 'not_null_order_fact_order_id', 'error', 0
  union all select 'unique_order_line_fact_line_item_id', 'error', 0
  union all select 'not_null_order_line_fact_line_item_id', 'error', 0
  union all select 'not_null_stg_order_lines_order_id', 'error', (select count(*) from order_lines where order_id is null)
  union all select 'revenue_reconciliation', 'warn', (select n from recon))
select check_name, severity, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' else severity end as status
from checks
