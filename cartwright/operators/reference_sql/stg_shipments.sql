-- Typed staging projection of shipments.
select shipment_id, order_id, shipped_at, loaded_at from shipments
