-- Typed staging projection of merchants, values as delivered.
select merchant_id, merchant_name, customer_type, tier, merchant_created_at, loaded_at from merchants
