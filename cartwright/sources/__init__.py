"""Feed schemas, readers, CSV and raw-zone loading, and table publishing."""
