"""Job run reports built from the cluster's run history and the driver logs.

Logs are provided as ``object_key`` and ``body`` columns, from ``sources.log_store.read_logs`` or an archive table.
"""
