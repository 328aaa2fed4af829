-- The order feed, row for row, after a CSV round trip.
select * from shop_orders
