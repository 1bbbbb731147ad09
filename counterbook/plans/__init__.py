"""Ready-made queries over a folder of tables: each takes (spark, data_dir) and
returns a DataFrame. SQL constants beside a query state the same result in
plain SQL over the raw tables, as an independent check of it."""
