"""Row-level expressions.

Most helpers here take and return Spark SQL strings, for use in ``where``, ``selectExpr`` and
``expr``. The Avro codec and the record hash have no built-in equivalent and are Arrow functions.
"""
