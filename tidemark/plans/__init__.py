"""Ready-made batch queries over a folder of message tables.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``event_messages.parquet``, ``payment_messages.parquet``, ``order_messages.parquet`` and
``product_master.parquet``, and returns a lazy DataFrame. Batch runs equal a streaming run
of the same job in one trigger.
"""
