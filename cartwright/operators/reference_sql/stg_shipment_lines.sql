-- Typed staging projection of the shipment-to-line bridge.
select shipment_line_item_id, shipment_id, line_item_id, quantity_shipped, loaded_at from shipment_lines
