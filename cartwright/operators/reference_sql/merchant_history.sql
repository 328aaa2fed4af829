-- Type 2 merchant history: one row per landed version with its validity range.
with v as (select distinct merchant_id, loaded_at, merchant_name, customer_type, tier
           from merchants where merchant_id is not null)
select merchant_id, loaded_at as valid_from,
       lead(loaded_at) over (partition by merchant_id order by loaded_at) as valid_to,
       merchant_name, customer_type, tier,
       lead(loaded_at) over (partition by merchant_id order by loaded_at) is null as is_current
from v
