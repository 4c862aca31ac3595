"""Named jobs over the keyed inputs; each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Jobs that write
outputs put them in a fresh folder under the session's checkpoint directory
and return what they wrote.
"""
