-- Current merchant dimension.
select merchant_id, merchant_name, customer_type, tier, merchant_created_at
from merchants where merchant_id is not null
qualify row_number() over (partition by merchant_id order by loaded_at desc) = 1
