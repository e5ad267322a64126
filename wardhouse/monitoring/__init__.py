"""ETL monitoring: the load log, the scheduler's run history and the dashboards built on them."""
