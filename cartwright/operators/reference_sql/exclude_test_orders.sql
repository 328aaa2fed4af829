-- Raw order rows of real orders: the flag is not 'true' in any letter case.
select * from shop_orders where lower(is_test) is distinct from 'true'
