-- Values of enumerated columns outside their accepted sets.
select 'shop_orders.order_status' as column_name, order_status as value, count(*) as n_rows from shop_orders
where order_status is not null and order_status not in ('cancelled', 'pending', 'partially_shipped', 'shipped', 'partially_cancelled') group by 2
union all
select 'order_lines.line_status', line_status, count(*) from order_lines
where line_status is not null and line_status not in ('pending', 'fulfilled', 'cancelled', 'refunded') group by 2
union all
select 'merchants.customer_type', customer_type, count(*) from merchants
where customer_type is not null and customer_type not in ('B2B', 'B2C', 'MKT') group by 2
union all
select 'merchants.tier', tier, count(*) from merchants
where tier is not null and tier not in ('STD', 'ENT', 'PLT') group by 2
union all
select 'refunds_payments.tender_type', tender_type, count(*) from refunds_payments
where tender_type is not null and tender_type not in ('card', 'store_credit') group by 2
