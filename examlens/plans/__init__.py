"""Job entry points over a folder of tables, bulk answers to logged dashboard
requests, and the dashboard's default selection."""
